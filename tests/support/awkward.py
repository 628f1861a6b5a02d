"""A small dataset with frequent edge cases: hot keys, nulls, duplicates and malformed text.

All names and text values, including the corrupted ones, are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from quizmill.plans.ordered import MIN_SLICE_ROWS_SETTING
from quizmill.schemas import OPTION_TEXTS

# Force small tables onto the large-data code paths: no broadcast joins, and sliced groups.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_SLICE_ROWS_SETTING: "5",
}

GUEST = "convidado"
HOT_QUESTION = 7

NAMES = [
    *("ana", "Ana", "ana ", "", "bia", "a:b", "a:7"),
    *("zé", "ze\N{COMBINING ACUTE ACCENT}", "Zoe", 'c,"d"', "￿", "😀"),
]
TEXTS = [
    "plain",
    "",
    " padded ",
    'comma, "quote"',
    "back\\slash\\",
    'slash\\"quote',
    "line\nbreak",
    "windows\r\nbreak",
    "return\ronly",
    "#hash",
    '"',
    '""',
    "null",
    "😀 ção",
    "long " * 9000,
]
CHOICES = [*"aaabbbccdd", "A", "a ", " ", "", "free text"]
KEYS = [*"aabbccd", "A", ""]
SUBJECTS = ["álgebra", "álgebra", "lógica", "lógica", "Álgebra", ""]
DIFFICULTIES = ["baixa", "média", "alta", "Alta"]
KNOWN_IDS = [*range(-1, 24), 2**40, 2**63 - 1]
ALL_IDS = [*KNOWN_IDS, 50, 51, 52, 53, 54]
ATTEMPT_NUMBERS = [1, 1, 1, 2, 2, 3, 5, 0, -1, 2**31 - 1]
GOOD_TIMES = [
    "03/07/2025 14:05",
    "3/7/2025 8:5",
    " 4/07/2025 \t 23:59",
    "09/03/2025 02:30",
    "29/02/2024 00:00",
    "10/10/1582 12:00",
]
BAD_TIMES = [
    "",
    "31/02/2025 10:00",
    "03/07/2025 24:00",
    "03/07/2025 14:05\n",
    "2025-07-03 14:05",
]
INTEGER_TEXTS = [
    "07",
    "+2",
    " 3 ",
    "-1",
    "2.0",
    "x",
    "",
    "\t2",
    "٢",
    "2147483648",
    "9" * 20,
]
BAD_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "[{",
    "[] []",
    "[]]",
    "[{},]",
    "[NaN]",
    "[{'a': 1}]",
]
ODD_JSON_VALUES = [
    None,
    2.0,
    2.5,
    1e2,
    "2",
    "+3",
    " 2",
    "2.0",
    True,
    [1],
    {"a": 1},
    2**31,
    2**63,
]

# Daylight saving time starts in New York on this date: clocks skip from 02:00 to 03:00.
_START = datetime(2025, 3, 9, 1, 30)


class _EdgeCaseBuilder:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self.pick = self._random.choice

    def chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def with_nulls(self, record: dict, probability: float) -> dict:
        return {
            name: None if self.chance(probability) else value
            for name, value in record.items()
        }

    def feed(self, records: list[dict]) -> list[dict]:
        """Add ``seq`` and ``poll_no``, with a few polls out of order, and randomize row order."""
        sequenced_records = [
            {
                "seq": (index - 3) * 10**9,
                "poll_no": 1
                + 2500 * (self.pick(range(20)) if self.chance(0.05) else index // 20),
                **record,
            }
            for index, record in enumerate(records)
        ]
        return self._random.sample(sequenced_records, len(sequenced_records))

    def attributes(self) -> dict:
        return {
            "question_text": self.pick(TEXTS[:-1]),
            **dict.fromkeys(OPTION_TEXTS, "option"),
            "alternativa_correta": self.pick(KEYS),
            "dificuldade": self.pick(DIFFICULTIES),
            "assunto": self.pick(SUBJECTS),
        }

    def sent_question(self) -> dict:
        if self.chance(1 / 3):
            defaults = dict.fromkeys(self.attributes(), "same")
            return {
                "question_id": HOT_QUESTION,
                **defaults,
                "alternativa_correta": self.pick("aab"),
            }
        return {"question_id": self.pick(ALL_IDS[8:-2]), **self.attributes()}

    def answer_key(self) -> dict:
        if self.chance(1 / 3):
            attempt = 1 if self.chance(0.6) else self.pick(range(200))
            return {
                "usuario": GUEST,
                "question_id": HOT_QUESTION,
                "nro_tentativa": attempt,
            }
        return {
            "usuario": self.pick(NAMES),
            "question_id": self.pick(ALL_IDS),
            "nro_tentativa": self.pick(ATTEMPT_NUMBERS),
        }

    def sent_answer(self) -> dict:
        time = self.pick(BAD_TIMES if self.chance(0.1) else GOOD_TIMES)
        return {
            **self.answer_key(),
            "alternativa_escolhida": self.pick(CHOICES),
            "datahora": time,
        }

    def moment(self) -> datetime:
        if self.chance(0.02):
            return self.pick(
                [datetime(1969, 12, 31, 23, 59, 59, 500), datetime(2035, 1, 1)]
            )
        if self.chance(0.05):
            return datetime(2025, 7, 3, 14, 5)
        days = self.pick(range(120)) if self.chance(0.4) else 0
        microseconds = self.pick(range(60 * 10**6)) if self.chance(0.2) else 0
        minutes = self.pick([0, 0, 1, 4, 5, 35, 60, 91])
        return _START + timedelta(days=days, minutes=minutes, microseconds=microseconds)

    def questions(self) -> list[dict]:
        return [
            {
                "question_id": question_id,
                "id": 3 * index + 1,
                **self.with_nulls(
                    {**self.attributes(), "criado_em": self.moment()}, 0.1
                ),
                "question_text": [*TEXTS, None][index % (len(TEXTS) + 1)],
            }
            for index, question_id in enumerate(KNOWN_IDS)
        ]

    def answers(self, count: int) -> list[dict]:
        def make_answer() -> dict:
            time = self.moment()
            delay = timedelta(
                hours=self.pick([-1, 0, 24]), microseconds=self.pick([0, 1])
            )
            return {**self.sent_answer(), "datahora": time, "criado_em": time + delay}

        ids = self._random.sample(range(-10, 10 * count), count)
        return [
            {"id": answer_id, **self.with_nulls(make_answer(), 0.03)}
            for answer_id in ids
        ]

    def body(self, make_record) -> str | None:
        if self.chance(0.2):
            return self.pick(BAD_BODIES)
        elements = [make_record() for _ in range(self.pick(range(1, 12)))]
        first = elements[0]
        if self.chance(0.4):
            first[self.pick(["question_id", *first])] = self.pick(ODD_JSON_VALUES)
        elif self.chance(0.15):
            field_name = self.pick(list(first))
            first[field_name.upper()] = first.pop(field_name)
        elif self.chance(0.15):
            elements.append(self.pick([None, 1, [], json.dumps(first)]))
        text = json.dumps(
            elements, ensure_ascii=self.chance(0.5), indent=self.pick([None, 1])
        )
        return (
            text.replace("{", '{"question_id": "overridden", ', 1)
            if self.chance(0.2)
            else text
        )

    def post(self, make_record) -> dict:
        return {"body": self.body(make_record)}

    def staged_record(self) -> dict:
        if self.chance(0.05):
            key = self.pick(["Answer:a:1:1", "answers:1", "question", "sessao:7"])
            fields = {"x": "y"}
        elif self.chance(0.3):
            fields = self.sent_question()
            template = self.pick(
                ["{}"] * 8 + ["00{}", "{}:draft", "q{}", ":{}", " {} ", ""]
            )
            key = "question:" + template.format(fields.pop("question_id"))
        else:
            fields = {name: str(value) for name, value in self.sent_answer().items()}
            template = (
                "{usuario}:{question_id}:{nro_tentativa}" if self.chance(0.9) else "7:1"
            )
            key = "answer:" + template.format(**fields)
            if self.chance(0.15):
                fields[self.pick(["question_id", "nro_tentativa"])] = self.pick(
                    INTEGER_TEXTS
                )
            if self.chance(0.1):
                del fields["question_id"]
        fields = {} if self.chance(0.05) else self.with_nulls(fields, 0.01)
        return {"record_key": key, "record_fields": fields}

    def call(self, make_record, path_template: str) -> dict:
        verb = self.pick(["create", "create", "get", "get", "update", "delete"])
        if self.chance(0.02):
            verb = self.pick(["delete_all", "GET"])
        path = path_template.format(**make_record())
        if self.chance(0.1):
            signed_path = path.replace("7", "+7")
            path = self.pick(
                [None, "", f"0{path}", f"{path} ", f"{path}\n", signed_path]
            )
        payload = None if self.chance(0.05) else self.with_nulls(make_record(), 0.01)
        return {"verb": verb, "path_key": path, "payload": payload}

    def key_change(self) -> dict:
        edge_cases = ["pessoa:", "pessoa:1 ", "Pessoa:1", "pessoas:1", "cache:pessoa:1"]
        return {
            "record_key": self.pick(
                [*edge_cases, *(f"pessoa:{n}" for n in [0] * 9 + [*range(20)])]
            ),
            "event_name": self.pick(["set", "set", "set", "del", "expired", "DEL"]),
            "record_value": self.pick([None, *TEXTS[:-1]]),
        }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all eight input tables deterministically from ``seed``."""
    builder = _EdgeCaseBuilder(seed)
    answer_path_template = "{usuario}:{question_id}:{nro_tentativa}"
    changes = builder.feed([builder.key_change() for _ in range(300)])
    return {
        "questions": builder.questions(),
        "answers": builder.answers(2500),
        "question_posts": builder.feed(
            [builder.post(builder.sent_question) for _ in range(150)]
        ),
        "answer_posts": builder.feed(
            [builder.post(builder.sent_answer) for _ in range(400)]
        ),
        "staged_records": builder.feed([builder.staged_record() for _ in range(900)]),
        "question_calls": builder.feed(
            [builder.call(builder.sent_question, "{question_id}") for _ in range(600)]
        ),
        "answer_calls": builder.feed(
            [
                builder.call(builder.sent_answer, answer_path_template)
                for _ in range(900)
            ]
        ),
        "key_changes": changes + changes[::7],
    }
