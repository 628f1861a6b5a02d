"""DuckDB reference queries for each streaming job's output after all input is processed.

Columns that depend on wall-clock time or batch boundaries, such as load times, are omitted.
"""

from quizmill.analytics.sql import LEADERBOARD_ORDER, SOLVED_AGGREGATES
from quizmill.functions.sql import CORRECT, OPTIONS, count_where, seconds_between
from quizmill.operators.sql import (
    ANSWER_OUTCOMES_PER_POLL,
    ATTRIBUTES,
    DECODE_ANSWERS,
    DECODE_QUESTIONS,
    FIELDS,
    KEY,
    IS_GRADED_CORRECT,
    SCORED_ANSWERS,
)
from quizmill.warehouse.sql import LATEST_EDITS, QUARANTINE_RECORDS

_PERSON_CHANGES = "SELECT * FROM key_changes WHERE starts_with(record_key, 'pessoa:')"

STREAM_ANSWERS = f"SELECT seq, {FIELDS} FROM ({DECODE_ANSWERS})"

STREAM_QUESTIONS = f"""
WITH edits AS ({LATEST_EDITS})
SELECT question_id, {ATTRIBUTES}, seq AS source_seq FROM edits
UNION ALL SELECT question_id, {ATTRIBUTES}, NULL FROM questions ANTI JOIN edits USING (question_id)
"""

STORED_ROWS_PER_POLL = f"""
SELECT poll_no, count(answer) AS answers_loaded, count(question) AS questions_current,
    count(failure) AS held
FROM (
    SELECT seq, 1 AS answer FROM ({DECODE_ANSWERS})
    UNION ALL BY NAME SELECT seq, 1 AS question FROM ({LATEST_EDITS})
    UNION ALL BY NAME SELECT seq, 1 AS failure FROM ({QUARANTINE_RECORDS})
) JOIN staged_records USING (seq) GROUP BY poll_no
"""

STREAM_KEY_CHANGES = f"SELECT seq, record_value FROM ({_PERSON_CHANGES})"

CHANGE_HISTORY = f"""
SELECT IF(poll_no <= 17280, 'before_clear', 'after_clear') AS reading, seq, record_value
FROM ({_PERSON_CHANGES})
"""

STREAM_LATEST_KEY_VALUES = f"""
SELECT record_key, record_value, seq AS last_seq, count(*) OVER same_key AS changes
FROM (SELECT DISTINCT * FROM ({_PERSON_CHANGES})) WINDOW same_key AS (PARTITION BY record_key)
QUALIFY seq = max(seq) OVER same_key AND event_name NOT IN ('del', 'expired')
"""

STREAM_DEDUP_ANSWERS = (
    f"SELECT seq, pos, {KEY}, status FROM ({ANSWER_OUTCOMES_PER_POLL})"
)

STREAM_VOTE_TALLY = f"""
SELECT question_id,
    {count_where("alternativa_escolhida = 'a'")} AS votes_a,
    {count_where("alternativa_escolhida = 'b'")} AS votes_b,
    {count_where("alternativa_escolhida = 'c'")} AS votes_c,
    {count_where("alternativa_escolhida = 'd'")} AS votes_d,
    {count_where(f"coalesce(alternativa_escolhida, '') NOT IN {OPTIONS}")} AS votes_other,
    count(*) AS total_votos
FROM answers WHERE question_id IS NOT NULL GROUP BY ALL
"""

STREAM_LEADERBOARD = f"""
SELECT *, (row_number() OVER (ORDER BY {LEADERBOARD_ORDER}))::INT AS place
FROM (SELECT usuario, {SOLVED_AGGREGATES} FROM ({SCORED_ANSWERS}) GROUP BY ALL)
WHERE usuario IS NOT NULL AND solved > 0 QUALIFY place <= 100
"""

STREAM_HOURLY_ACTIVITY = f"""
SELECT date_trunc('hour', datahora) AS hour_start, assunto, count(*) AS total_respostas,
    {count_where(CORRECT)} AS acertos, count(DISTINCT usuario) AS students
FROM answers LEFT JOIN questions USING (question_id) WHERE datahora IS NOT NULL GROUP BY ALL
"""

STREAM_ATTEMPT_PROGRESS = f"""
WITH attempts AS (
    SELECT * FROM answers WHERE COLUMNS('usuario|question_id|nro_tentativa|datahora') IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY {KEY})
), gaps AS (
    SELECT *, {seconds_between("lag(datahora) OVER run", "datahora")} AS gap
    FROM attempts WINDOW run AS (PARTITION BY usuario, question_id ORDER BY nro_tentativa)
)
SELECT usuario, question_id, count(*) AS attempts, max(nro_tentativa) AS last_attempt,
    last(alternativa_escolhida ORDER BY nro_tentativa) AS last_choice,
    min(gap) AS shortest_gap, max(gap) AS longest_gap
FROM gaps GROUP BY ALL
"""

STREAM_ANSWER_BURSTS = """
SELECT usuario, date_trunc('minute', datahora) - to_minutes(shift) AS window_start,
    count(DISTINCT question_id) AS total_questoes, count(*) AS total_respostas
FROM (SELECT *, unnest(range(5)) AS shift FROM answers)
WHERE usuario IS NOT NULL AND question_id IS NOT NULL AND datahora IS NOT NULL
GROUP BY ALL HAVING total_questoes >= 10
"""

STREAM_GRADE_LATE_QUESTIONS = f"""
WITH arrivals AS (
    SELECT question_id, seq AS question_seq, alternativa_correta FROM ({DECODE_QUESTIONS})
    QUALIFY seq = min(seq) OVER (PARTITION BY question_id)
)
SELECT seq, question_id, IF(question_seq IS NULL, 'waiting', 'graded') AS status, question_seq,
    IF(question_seq IS NULL, NULL, {IS_GRADED_CORRECT}) AS is_correct
FROM ({DECODE_ANSWERS}) ANTI JOIN questions USING (question_id)
LEFT JOIN arrivals USING (question_id)
"""
