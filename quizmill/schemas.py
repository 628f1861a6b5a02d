"""Schemas for questions, answers and their raw input feeds.

Column names are Portuguese because clients send them that way; the README has a glossary.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The four options and the field names, as clients send them.
OPTIONS = ("a", "b", "c", "d")
OPTION_TEXTS = ("alternativa_a", "alternativa_b", "alternativa_c", "alternativa_d")
QUESTION_ATTRIBUTES = (
    "question_text",
    *OPTION_TEXTS,
    "alternativa_correta",
    "dificuldade",
    "assunto",
)
ANSWER_FIELDS = (
    "question_id",
    "alternativa_escolhida",
    "datahora",
    "usuario",
    "nro_tentativa",
)
ANSWER_KEY = ("usuario", "question_id", "nro_tentativa")

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_ATTRIBUTE_TYPES = dict.fromkeys(QUESTION_ATTRIBUTES, _TEXT)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class RecordKind:
    """Metadata for a record kind (question or answer), used by the record operators.

    Attributes:
        name: ``question`` or ``answer``.
        schema: The required fields of a client payload.
        key: The fields that identify a record, in the order they appear in its key.
        staged_fields: The fields stored in the field map of a staged record.
        editable_field: The only field that an update may change.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    staged_fields: tuple[str, ...]
    editable_field: str

    @property
    def prefix(self) -> str:
        """The staging key prefix for this kind."""
        return f"{self.name}:"

    @property
    def table(self) -> str:
        """The name of the warehouse table for this kind."""
        return f"{self.name}s"

    @property
    def fields(self) -> list[str]:
        """The names of the required payload fields."""
        return self.schema.fieldNames()


QUESTION = RecordKind(
    name="question",
    schema=_schema(question_id=_LONG, **_ATTRIBUTE_TYPES),
    key=("question_id",),
    staged_fields=QUESTION_ATTRIBUTES,
    editable_field="question_text",
)
ANSWER = RecordKind(
    name="answer",
    schema=_schema(
        question_id=_LONG,
        alternativa_escolhida=_TEXT,
        datahora=_TEXT,
        usuario=_TEXT,
        nro_tentativa=_INT,
    ),
    key=ANSWER_KEY,
    staged_fields=ANSWER_FIELDS,
    editable_field="alternativa_escolhida",
)

# In the raw feeds, `seq` is the arrival order and `poll_no` is the first loader poll after arrival.
TABLE_SCHEMAS = {
    "questions": _schema(
        question_id=_LONG, id=_LONG, **_ATTRIBUTE_TYPES, criado_em=_TIME
    ),
    "answers": _schema(
        id=_LONG,
        question_id=_LONG,
        alternativa_escolhida=_TEXT,
        datahora=_TIME,
        usuario=_TEXT,
        nro_tentativa=_INT,
        criado_em=_TIME,
    ),
    "question_posts": _schema(seq=_LONG, poll_no=_INT, body=_TEXT),
    "answer_posts": _schema(seq=_LONG, poll_no=_INT, body=_TEXT),
    "question_calls": _schema(
        seq=_LONG, verb=_TEXT, path_key=_TEXT, payload=QUESTION.schema
    ),
    "answer_calls": _schema(
        seq=_LONG, verb=_TEXT, path_key=_TEXT, payload=ANSWER.schema
    ),
    "staged_records": _schema(
        seq=_LONG, poll_no=_INT, record_key=_TEXT, record_fields=MapType(_TEXT, _TEXT)
    ),
    "key_changes": _schema(
        seq=_LONG, poll_no=_INT, record_key=_TEXT, event_name=_TEXT, record_value=_TEXT
    ),
}
