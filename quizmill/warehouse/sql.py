"""DuckDB reference queries that define the expected output of the warehouse jobs."""

from quizmill.functions.sql import (
    CORRECT,
    OPTIONS,
    count_where,
    parse_answer_time,
    path_key,
)
from quizmill.operators.sql import (
    ANSWER_OUTCOMES_PER_POLL,
    ATTRIBUTES,
    DECODE_ANSWERS,
    DECODE_QUESTIONS,
    DECODED_QUESTIONS,
    FIELDS,
    KEY,
    accepted_elements,
    created_elements,
    decoded_answers,
    valid_payload,
)
from quizmill.reports.sql import (
    QUESTION_ACCURACY,
    STUDENT_ACCURACY_RANK,
    STUDENT_FINAL_RANK,
)
from quizmill.schemas import ANSWER, ANSWER_FIELDS, ANSWER_KEY, QUESTION, RecordKind
from quizmill.warehouse.drain import DEFAULT_LOAD_TIME

_ANSWER_PATH = path_key(*ANSWER_KEY)
_LOAD_TIME = f"TIMESTAMP '{DEFAULT_LOAD_TIME}'"

# Loading

DRAIN_ANSWERS = f"""
SELECT * FROM answers
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM answers) + row_number() OVER (ORDER BY seq),
    {FIELDS}, {_LOAD_TIME}
FROM ({DECODE_ANSWERS})
"""

LATEST_EDITS = f"""
SELECT * FROM ({DECODE_QUESTIONS}) QUALIFY seq = max(seq) OVER (PARTITION BY question_id)
"""

DRAIN_QUESTIONS = f"""
WITH edits AS ({LATEST_EDITS})
SELECT * FROM questions ANTI JOIN edits USING (question_id)
UNION ALL
SELECT question_id, id, {ATTRIBUTES}, criado_em
FROM edits JOIN (SELECT question_id, id, criado_em FROM questions) USING (question_id)
UNION ALL
SELECT question_id,
    (SELECT coalesce(max(id), 0) FROM questions) + row_number() OVER (ORDER BY question_id),
    {ATTRIBUTES}, {_LOAD_TIME}
FROM edits ANTI JOIN questions USING (question_id)
"""

QUARANTINE_RECORDS = f"""
SELECT seq, record_key, 'answer' AS kind, reason FROM ({decoded_answers()}) WHERE reason IS NOT NULL
UNION ALL
SELECT seq, record_key, 'question', reason FROM ({DECODED_QUESTIONS}) WHERE reason IS NOT NULL
"""

_REPAIRED_ID = """coalesce(record_fields['question_id'],
    IF(len(string_split(record_key, ':')) >= 4, string_split(record_key, ':')[-2], NULL))"""

RETRY_QUARANTINED = f"""
WITH retried AS (
    SELECT * FROM ({decoded_answers(_REPAIRED_ID)}) SEMI JOIN ({QUARANTINE_RECORDS}) USING (seq)
)
SELECT seq, 'loaded' AS status, reason, {FIELDS} FROM retried WHERE reason IS NULL
UNION ALL BY NAME SELECT seq, 'held' AS status, reason FROM retried WHERE reason IS NOT NULL
UNION ALL BY NAME
SELECT seq, 'held' AS status, reason FROM ({DECODED_QUESTIONS}) WHERE reason IS NOT NULL
"""

POSTS_TO_REPORTS = f"""
WITH questions AS (
    SELECT * FROM ({accepted_elements(QUESTION)})
    QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY poll_no DESC, seq, pos) = 1
), answers AS (
    SELECT row_number() OVER (ORDER BY poll_no, seq, pos) AS id, {FIELDS}
    FROM ({ANSWER_OUTCOMES_PER_POLL}) WHERE status = 'loaded'
)
SELECT * FROM ({STUDENT_FINAL_RANK}) ORDER BY rank_final
"""

SUBMIT_AND_DRAIN = f"""
WITH sent AS (
    SELECT * REPLACE ({parse_answer_time("datahora")} AS datahora),
        'answer:' || {_ANSWER_PATH} AS record_key
    FROM ({created_elements(ANSWER)})
)
SELECT record_key, seq, pos, 'appended' AS status,
    (SELECT coalesce(max(id), 0) FROM answers) + row_number() OVER (ORDER BY seq, pos) AS answer_id,
    alternativa_escolhida, datahora, NULL AS question_text, NULL AS alternativa_correta,
    {_LOAD_TIME} AS criado_em
FROM sent WHERE datahora IS NOT NULL
UNION ALL BY NAME SELECT record_key, seq, pos, 'held' AS status FROM sent WHERE datahora IS NULL
UNION ALL BY NAME
SELECT 'question:' || question_id AS record_key, seq, pos,
    IF(id IS NULL, 'inserted', 'overwritten') AS status, e.question_text, e.alternativa_correta,
    IF(id IS NULL, {_LOAD_TIME}, criado_em) AS criado_em
FROM ({created_elements(QUESTION)}) e LEFT JOIN questions USING (question_id)
"""

JDBC_WAREHOUSE = f"""
SELECT question_id, question_text, count(a.id) AS total_respostas,
    {count_where(CORRECT)} AS acertos, count(DISTINCT usuario) AS students,
    max(datahora) AS last_answered, max(a.criado_em) AS last_loaded
FROM answers a FULL JOIN questions USING (question_id) GROUP BY ALL
"""

# CRUD operations by key

GET_QUESTIONS = f"""
SELECT seq, path_key, IF(question_id IS NULL, 'not_found', 'found') AS status, {ATTRIBUTES}
FROM question_calls LEFT JOIN questions ON path_key = question_id::VARCHAR WHERE verb = 'get'
"""

GET_ANSWERS = f"""
SELECT seq, path_key, IF(id IS NULL, 'not_found', 'found') AS status,
    count(id) OVER (PARTITION BY seq) AS copies, id, alternativa_escolhida, datahora
FROM answer_calls LEFT JOIN answers ON path_key = {_ANSWER_PATH} WHERE verb = 'get'
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY id) = 1
"""


def _build_insert_sql(kind: RecordKind) -> str:
    key_columns = ", ".join(kind.key)
    return f"""
    SELECT seq, {key_columns}, CASE
        WHEN NOT is_valid THEN 'invalid'
        WHEN is_stored OR seq > min(seq) OVER (PARTITION BY {key_columns}, is_valid) THEN 'already_exists'
        ELSE 'created' END AS status
    FROM (
        SELECT seq, payload.*, {valid_payload(kind)} AS is_valid
        FROM {kind.name}_calls WHERE verb = 'create'
    ) LEFT JOIN (SELECT DISTINCT {key_columns}, true AS is_stored FROM {kind.table}) USING ({key_columns})
    """


INSERT_ANSWERS = _build_insert_sql(ANSWER)

INSERT_QUESTIONS = f"""
WITH outcomes AS ({_build_insert_sql(QUESTION)}), texts AS (
    SELECT question_id, question_text FROM questions
    UNION ALL
    SELECT question_id, payload.question_text FROM outcomes JOIN question_calls USING (seq)
    WHERE status = 'created'
)
SELECT outcomes.*, IF(status = 'invalid', NULL, question_text) AS stored_text
FROM outcomes LEFT JOIN texts USING (question_id)
"""


def _build_update_sql(kind: RecordKind) -> str:
    field = kind.editable_field
    return f"""
    SELECT t.* REPLACE (coalesce(payload.{field}, t.{field}) AS {field}),
        count(seq) OVER (PARTITION BY id) AS updates
    FROM {kind.table} t LEFT JOIN {kind.name}_calls
        ON path_key = {path_key(*kind.key)} AND verb = 'update' AND {valid_payload(kind)}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
    """


UPDATE_QUESTION_TEXT = _build_update_sql(QUESTION)
UPDATE_ANSWER_CHOICE = _build_update_sql(ANSWER)


def _build_delete_join_sql(kind: RecordKind) -> str:
    return f"""
    (SELECT *, seq = min(seq) OVER (PARTITION BY path_key) AS is_first
        FROM {kind.name}_calls WHERE verb = 'delete')
    LEFT JOIN {kind.table} ON IF(is_first, path_key, NULL) = {path_key(*kind.key)}
    """


DELETE_QUESTIONS = f"""
SELECT seq, path_key, IF(id IS NULL, 'not_found', 'deleted') AS status, question_id
FROM {_build_delete_join_sql(QUESTION)}
"""

DELETE_ANSWERS = f"""
SELECT seq, path_key, IF(count(id) = 0, 'not_found', 'deleted') AS status, count(id) AS removed
FROM {_build_delete_join_sql(ANSWER)} GROUP BY seq, path_key
"""

# Data quality

COMPACT_ANSWERS = f"""
SELECT *, count(*) OVER same_key AS copies,
    count(DISTINCT (alternativa_escolhida, datahora)) OVER same_key > 1 AS conflicting
FROM answers WINDOW same_key AS (PARTITION BY coalesce({_ANSWER_PATH}, id::VARCHAR))
QUALIFY id = min(id) OVER same_key
"""

ANSWER_QUALITY_AUDIT = f"""
SELECT criado_em::DATE AS load_day, count(*) AS total,
    {count_where(" OR ".join(f"{name} IS NULL" for name in ANSWER_FIELDS))} AS incomplete,
    {count_where("question_id IS NOT NULL AND is_known IS NULL")} AS orphaned,
    {count_where(f"alternativa_escolhida NOT IN {OPTIONS}")} AS invalid_choice,
    {count_where(f"{_ANSWER_PATH} IS NOT NULL AND id > first_id")} AS repeated,
    {count_where("criado_em > datahora + INTERVAL 24 HOURS")} AS late,
    {count_where("datahora > criado_em")} AS from_future
FROM (SELECT *, min(id) OVER (PARTITION BY {KEY}) AS first_id FROM answers)
LEFT JOIN (SELECT question_id, true AS is_known FROM questions) USING (question_id)
GROUP BY ALL
"""

ORPHAN_ANSWERS = f"""
SELECT question_id, count(*) AS total_respostas, count(DISTINCT usuario) AS students,
    min(datahora) AS first_answered, max(datahora) AS last_answered,
    question_id IN (SELECT question_id FROM ({DECODE_QUESTIONS})) AS pending
FROM answers ANTI JOIN questions USING (question_id)
WHERE question_id IS NOT NULL GROUP BY question_id
"""

RECONCILE_STAGED_ANSWERS = f"""
WITH matches AS (
    SELECT seq, {KEY}, min(id) AS key_id, min(id) FILTER (
        s.alternativa_escolhida = a.alternativa_escolhida AND s.datahora = a.datahora) AS equal_id
    FROM ({DECODE_ANSWERS}) s LEFT JOIN answers a USING ({KEY}) GROUP BY ALL
)
SELECT seq, {KEY},
    CASE WHEN key_id IS NULL THEN 'new' WHEN equal_id IS NULL THEN 'conflict' ELSE 'repeat' END
        AS verdict,
    coalesce(equal_id, key_id) AS matched_id
FROM matches
"""

# Revisions

QUESTION_VERSIONS = f"""
WITH changes AS (
    SELECT * FROM (
        SELECT NULL AS seq, question_id, {ATTRIBUTES} FROM questions
        UNION ALL SELECT seq, question_id, {ATTRIBUTES} FROM ({DECODE_QUESTIONS})
    )
    QUALIFY [{ATTRIBUTES}] IS DISTINCT FROM
        lag([{ATTRIBUTES}]) OVER (PARTITION BY question_id ORDER BY seq NULLS FIRST)
)
SELECT question_id, (row_number() OVER history)::INT AS version_no, seq AS from_seq,
    lead(seq) OVER history AS to_seq, {ATTRIBUTES},
    row_number() OVER history > 1
        AND alternativa_correta IS DISTINCT FROM lag(alternativa_correta) OVER history
        AS key_changed
FROM changes WINDOW history AS (PARTITION BY question_id ORDER BY seq NULLS FIRST)
"""

GRADE_AS_OF_ARRIVAL = f"""
WITH keys AS (
    SELECT a.seq, question_id, alternativa_escolhida AS chosen,
        coalesce(arg_max(e.alternativa_correta, e.seq) FILTER (e.seq < a.seq),
            q.alternativa_correta) AS key_then,
        coalesce(arg_max(e.alternativa_correta, e.seq), q.alternativa_correta) AS key_now
    FROM ({DECODE_ANSWERS}) a
    LEFT JOIN ({DECODE_QUESTIONS}) e USING (question_id) LEFT JOIN questions q USING (question_id)
    GROUP BY a.seq, question_id, chosen, q.alternativa_correta
)
SELECT seq, question_id, key_then, key_now,
    coalesce(chosen = nullif(key_then, ''), false) AS correct_then,
    coalesce(chosen = nullif(key_now, ''), false) AS correct_now
FROM keys
"""

REGRADE_AFTER_UPSERT = f"""
WITH drained AS ({DRAIN_QUESTIONS}), old_ranks AS ({STUDENT_ACCURACY_RANK}),
new_ranks AS (WITH questions AS (SELECT * FROM drained) SELECT * FROM ({STUDENT_ACCURACY_RANK}))
SELECT n.usuario, coalesce(o.total_respostas, 0) AS total_before,
    coalesce(o.acertos, 0) AS acertos_before, o.rank_acertos AS rank_before,
    n.total_respostas AS total_after, n.acertos AS acertos_after, n.rank_acertos AS rank_after
FROM new_ranks n LEFT JOIN old_ranks o ON n.usuario IS NOT DISTINCT FROM o.usuario
WHERE total_before <> total_after OR acertos_before <> acertos_after
"""

REFRESH_QUESTION_ACCURACY = f"""
WITH drained_questions AS ({DRAIN_QUESTIONS}), drained_answers AS ({DRAIN_ANSWERS}),
report AS (
    WITH questions AS (SELECT * FROM drained_questions), answers AS (SELECT * FROM drained_answers)
    SELECT * EXCLUDE (question_text) FROM ({QUESTION_ACCURACY})
)
SELECT report.*, coalesce(loaded, 0) AS added FROM report
LEFT JOIN (SELECT question_id, count(*) AS loaded FROM ({DECODE_ANSWERS}) GROUP BY ALL)
    USING (question_id)
"""
