"""Factories for synthetic questions, answers and their input feed records."""

import json
from datetime import datetime, timedelta

from quizmill.schemas import QUESTION_ATTRIBUTES

BASE_TIME = datetime(2025, 5, 19, 10, 0)


def sent_question(question_id: int, key: str = "a", **attributes: object) -> dict:
    """Build a question request payload with ``key`` as the correct option."""
    defaults = dict.fromkeys(QUESTION_ATTRIBUTES, "text")
    return {
        "question_id": question_id,
        **defaults,
        "alternativa_correta": key,
        **attributes,
    }


def sent_answer(
    student: str,
    question_id: int,
    attempt: int,
    choice: str = "a",
    time: str = "19/05/2025 10:00",
) -> dict:
    """Build an answer request payload."""
    return {
        "question_id": question_id,
        "alternativa_escolhida": choice,
        "datahora": time,
        "usuario": student,
        "nro_tentativa": attempt,
    }


def stored_questions(
    correct_options: dict[int, str], **attributes: object
) -> list[dict]:
    """Build ``questions`` rows from a mapping of question ID to correct option."""
    return [
        {
            "id": index,
            "criado_em": BASE_TIME,
            **sent_question(question_id, option, **attributes),
        }
        for index, (question_id, option) in enumerate(correct_options.items(), start=1)
    ]


def stored_answers(*attempts: tuple[str, int, int, str, float]) -> list[dict]:
    """Build ``answers`` rows from (student, question, attempt, choice, minutes after 10:00)."""
    return [
        {
            **sent_answer(*fields),
            "id": index,
            "datahora": BASE_TIME + timedelta(minutes=minutes),
        }
        for index, (*fields, minutes) in enumerate(attempts, start=1)
    ]


def post(seq: int, body: list | str | None, poll_no: int = 1) -> dict:
    """Build an upload request, serializing a list body as JSON."""
    body_text = json.dumps(body) if isinstance(body, list) else body
    return {"seq": seq, "poll_no": poll_no, "body": body_text}


def staged(seq: int, payload: dict, without: str | None = None) -> dict:
    """Convert a question or answer payload to a staged record, optionally omitting one field."""
    fields = {name: str(value) for name, value in payload.items() if name != without}
    if "usuario" in payload:
        key = "answer:{usuario}:{question_id}:{nro_tentativa}".format(**payload)
    else:
        key = f"question:{fields.pop('question_id')}"
    return {"seq": seq, "poll_no": 1, "record_key": key, "record_fields": fields}
