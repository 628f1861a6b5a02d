"""DuckDB SQL equivalents of the record operators."""

from pyspark.sql.types import StringType, StructField

from quizmill.functions.sql import (
    CORRECT,
    parse_answer_time,
    parse_integer,
    path_key,
    seconds_between,
)
from quizmill.schemas import (
    ANSWER,
    ANSWER_FIELDS,
    ANSWER_KEY,
    QUESTION,
    QUESTION_ATTRIBUTES,
    RecordKind,
)

ATTRIBUTES = ", ".join(QUESTION_ATTRIBUTES)
FIELDS = ", ".join(ANSWER_FIELDS)
KEY = ", ".join(ANSWER_KEY)
IS_GRADED_CORRECT = f"({CORRECT} AND alternativa_correta <> '')"

# Stored answers

SCORED_ANSWERS = f"""
SELECT a.*, q.assunto, q.dificuldade, q.alternativa_correta, {CORRECT} AS correct
FROM answers a JOIN questions q USING (question_id)
"""

FIRST_ATTEMPTS = f"""
SELECT * FROM ({SCORED_ANSWERS}) WHERE usuario IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY usuario, question_id ORDER BY nro_tentativa NULLS LAST, id) = 1
"""

ATTEMPT_GAPS = f"""
SELECT id, {KEY}, datahora, lag(datahora) OVER run AS tempo_inicio,
    {seconds_between("lag(datahora) OVER run", "datahora")} AS segundos_resposta
FROM answers
WINDOW run AS (PARTITION BY usuario, question_id ORDER BY nro_tentativa NULLS LAST, id)
"""

GRADE_ANSWERS = f"""
SELECT a.id, 'answer:' || {path_key(*ANSWER_KEY)} AS record_key, {FIELDS}, {IS_GRADED_CORRECT} AS is_correct
FROM answers a LEFT JOIN questions USING (question_id)
"""

# Uploads


def _raw_field(name: str) -> str:
    return (
        f"list_reverse(item_values)[list_position(list_reverse(item_names), '{name}')]"
    )


def _typed_field(field: StructField) -> str:
    json_type = f"json_type(sent_{field.name})"
    text = f"(sent_{field.name} ->> '$')"
    if isinstance(field.dataType, StringType):
        return f"IF({json_type} = 'VARCHAR', {text}, NULL)"
    sql_type = field.dataType.simpleString()
    number = f"TRY_CAST({text} AS DOUBLE)"
    as_integer = (
        f"IF({number} = floor({number}), TRY_CAST({number} AS {sql_type}), NULL)"
    )
    return f"IF({json_type} = 'DOUBLE', {as_integer}, {parse_integer(text, sql_type)})"


def _element_ctes(kind: RecordKind) -> str:
    """Build the ``bodies`` and ``elements`` CTEs. Reject ``[1,]`` and ``[NaN]``, which DuckDB allows."""
    without_strings = r"""regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g')"""
    return rf"""
    WITH bodies AS (
        SELECT seq, poll_no, IF(
            json_valid(body) AND regexp_matches(body, '^\s*\[')
                AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf'),
            body, NULL) -> '$[*]' AS items
        FROM {kind.name}_posts
    ), items AS (
        SELECT seq, poll_no, generate_subscripts(items, 1)::INT AS pos, unnest(items) AS item
        FROM bodies
    ), sent AS (
        SELECT seq, poll_no, pos, json_type(item) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
            {", ".join(f"{_raw_field(name)} AS sent_{name}" for name in kind.fields)}
        FROM (SELECT *, json_keys(item) AS item_names, item -> '$.*' AS item_values FROM items)
    ), elements AS (
        SELECT *, {" AND ".join(f"{name} IS NOT NULL" for name in kind.fields)} AS is_valid
        FROM (SELECT *, {", ".join(f"{_typed_field(field)} AS {field.name}" for field in kind.schema)} FROM sent)
    )
    """


def _valid_elements(kind: RecordKind) -> str:
    fields = ", ".join(kind.fields)
    return (
        f"{_element_ctes(kind)} SELECT seq, pos, {fields} FROM elements WHERE is_valid"
    )


def _validation_errors(kind: RecordKind) -> str:
    field_error_queries = (
        f"""SELECT seq, pos, '{name}', IF(sent_{name} IS NULL, 'missing', 'bad_value')
        FROM elements WHERE is_object AND {name} IS NULL""" for name in kind.fields
    )
    return f"""{_element_ctes(kind)}
    SELECT seq, 0 AS pos, '' AS field_name, 'bad_body' AS problem FROM bodies WHERE items IS NULL
    UNION ALL SELECT seq, pos, '', 'not_object' FROM elements WHERE NOT is_object
    UNION ALL {" UNION ALL ".join(field_error_queries)}
    """


def accepted_elements(kind: RecordKind) -> str:
    """Build a query for the typed elements of requests with no validation errors."""
    return f"""{_element_ctes(kind)}
    SELECT seq, poll_no, pos, {", ".join(kind.fields)} FROM elements
    QUALIFY bool_and(is_valid) OVER (PARTITION BY seq)
    """


def _is_first_per_key(kind: RecordKind) -> str:
    return (
        f"row_number() OVER (PARTITION BY {', '.join(kind.key)} ORDER BY seq, pos) = 1"
    )


def created_elements(kind: RecordKind) -> str:
    """Build a query for the first accepted element per key."""
    return (
        f"SELECT * FROM ({accepted_elements(kind)}) QUALIFY {_is_first_per_key(kind)}"
    )


def _submit(kind: RecordKind) -> str:
    return f"""
    SELECT seq, pos, {", ".join(kind.key)},
        IF({_is_first_per_key(kind)}, 'created', 'already_exists') AS status
    FROM ({accepted_elements(kind)})
    UNION ALL BY NAME SELECT DISTINCT seq, 0 AS pos, 'invalid' AS status FROM ({_validation_errors(kind)})
    """


LOAD_QUESTIONS_JSON = _valid_elements(QUESTION)
LOAD_ANSWERS_JSON = _valid_elements(ANSWER)
SUBMIT_QUESTIONS = _submit(QUESTION)
SUBMIT_ANSWERS = _submit(ANSWER)

VALIDATE_RECORDS = f"""
SELECT 'question' AS kind, * FROM ({_validation_errors(QUESTION)})
UNION ALL SELECT 'answer', * FROM ({_validation_errors(ANSWER)})
"""

SUBMIT_AND_GRADE_ANSWERS = f"""
SELECT 'answer:' || {path_key(*ANSWER_KEY)} AS record_key, {KEY}, alternativa_escolhida, datahora,
    {IS_GRADED_CORRECT} AS is_correct
FROM ({created_elements(ANSWER)}) LEFT JOIN ({created_elements(QUESTION)}) USING (question_id)
"""

ANSWER_OUTCOMES_PER_POLL = f"""
WITH timed AS (
    SELECT * REPLACE ({parse_answer_time("datahora")} AS datahora),
        row_number() OVER (PARTITION BY {KEY}, poll_no ORDER BY seq, pos) = 1 AS opens_poll
    FROM ({accepted_elements(ANSWER)})
)
SELECT *, CASE
    WHEN NOT opens_poll OR bool_or(opens_poll AND datahora IS NULL) OVER earlier
        THEN 'already_exists'
    WHEN datahora IS NULL THEN 'held'
    ELSE 'loaded' END AS status
FROM timed
WINDOW earlier AS (PARTITION BY {KEY} ORDER BY poll_no, seq, pos
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

# Staged records

_ATTRIBUTE_FIELDS = ", ".join(
    f"record_fields['{name}'] AS {name}" for name in QUESTION_ATTRIBUTES
)


def decoded_answers(question_id_expr: str = "record_fields['question_id']") -> str:
    """Build a query for typed staged answers and their ``reason``, given SQL for the raw question id."""
    return f"""
    SELECT *, CASE
        WHEN {question_id_expr} || alternativa_escolhida || record_fields['datahora'] || usuario
            || record_fields['nro_tentativa'] IS NULL THEN 'missing_field'
        WHEN question_id IS NULL OR nro_tentativa IS NULL THEN 'bad_integer'
        WHEN datahora IS NULL THEN 'bad_date' END AS reason
    FROM (
        SELECT *, {parse_integer(f"trim({question_id_expr}, ' ')", "BIGINT")} AS question_id,
            record_fields['alternativa_escolhida'] AS alternativa_escolhida,
            {parse_answer_time("record_fields['datahora']")} AS datahora,
            record_fields['usuario'] AS usuario,
            {parse_integer("trim(record_fields['nro_tentativa'], ' ')", "INT")} AS nro_tentativa
        FROM staged_records
        WHERE starts_with(record_key, 'answer:') AND cardinality(record_fields) > 0
    )
    """


DECODED_QUESTIONS = f"""
SELECT *, CASE
    WHEN {" || ".join(QUESTION_ATTRIBUTES)} IS NULL THEN 'missing_field'
    WHEN question_id IS NULL THEN 'bad_integer' END AS reason
FROM (
    SELECT *, {_ATTRIBUTE_FIELDS},
        {parse_integer("trim(split_part(record_key, ':', 2), ' ')", "BIGINT")} AS question_id
    FROM staged_records
    WHERE starts_with(record_key, 'question:') AND cardinality(record_fields) > 0
)
"""

DECODE_ANSWERS = (
    f"SELECT seq, poll_no, {FIELDS} FROM ({decoded_answers()}) WHERE reason IS NULL"
)

DECODE_QUESTIONS = f"""
SELECT seq, poll_no, question_id, {ATTRIBUTES} FROM ({DECODED_QUESTIONS}) WHERE reason IS NULL
"""

PARSE_ANSWER_TIME = f"""
SELECT seq, record_fields['datahora'] AS raw_text, {parse_answer_time("raw_text")} AS datahora,
    datahora::VARCHAR AS iso_text
FROM staged_records WHERE starts_with(record_key, 'answer:') AND raw_text IS NOT NULL
"""

_CURRENT_RECORDS = """
SELECT * FROM staged_records
QUALIFY seq = max(seq) OVER (PARTITION BY record_key) AND cardinality(record_fields) > 0
"""

SCAN_KEYSPACE = f"""
SELECT record_key, seq, unnest(map_keys(record_fields)) AS field_name,
    unnest(map_values(record_fields)) AS field_value
FROM ({_CURRENT_RECORDS}) WHERE starts_with(record_key, 'answer:')
"""

LIST_QUESTIONS = f"""
SELECT record_key, {_ATTRIBUTE_FIELDS} FROM ({_CURRENT_RECORDS})
WHERE starts_with(record_key, 'question:')
"""


def _reset_store(*kinds: RecordKind) -> str:
    is_reset = f"kind IN ({', '.join(repr(kind.name) for kind in kinds)})"
    return f"""
    SELECT kind, IF({is_reset}, count(seq), 0) AS deleted,
        IF({is_reset}, 0, count(seq)) AS remaining
    FROM (VALUES ('question'), ('answer'), ('other')) kinds(kind)
    LEFT JOIN ({_CURRENT_RECORDS}) ON kind = coalesce(
        nullif(regexp_extract(record_key, '^(question|answer):', 1), ''), 'other')
    GROUP BY kind
    """


DELETE_ALL_RECORDS = _reset_store(QUESTION, ANSWER)
DELETE_ALL_QUESTIONS = _reset_store(QUESTION)
DELETE_ALL_ANSWERS = _reset_store(ANSWER)

# Calls


def valid_payload(kind: RecordKind) -> str:
    """Build a predicate that checks that every field of a call's payload is non-null."""
    return f"({' AND '.join(f'payload.{name} IS NOT NULL' for name in kind.fields)})"


def _encode(kind: RecordKind) -> str:
    key = path_key(*(f"payload.{name}" for name in kind.key))
    values = ", ".join(f"payload.{name}::VARCHAR" for name in kind.staged_fields)
    return f"""
    SELECT '{kind.name}' AS kind, seq, '{kind.prefix}' || {key} AS record_key,
        unnest({list(kind.staged_fields)}) AS field_name, unnest([{values}]) AS field_value
    FROM {kind.name}_calls WHERE verb = 'create' AND {valid_payload(kind)}
    """


ENCODE_RECORDS = f"{_encode(QUESTION)} UNION ALL {_encode(ANSWER)}"
