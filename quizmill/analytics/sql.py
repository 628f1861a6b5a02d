"""DuckDB reference queries for the exact analyses."""

from quizmill.functions.sql import BY_NAME, CORRECT, OPTIONS, count_where, percent
from quizmill.operators.sql import FIRST_ATTEMPTS, KEY, SCORED_ANSWERS
from quizmill.reports.sql import ACCURACY

SOLVED_AGGREGATES = "count(DISTINCT question_id) FILTER (correct) AS solved, count(*) AS total_respostas"
LEADERBOARD_ORDER = f"solved DESC, total_respostas, {BY_NAME}"

_DISTINCT_ATTEMPTS = f"""
SELECT * FROM ({SCORED_ANSWERS}) WHERE usuario IS NOT NULL AND nro_tentativa IS NOT NULL
QUALIFY id = min(id) OVER (PARTITION BY {KEY})
"""
_ATTEMPT_WINDOW = "(PARTITION BY usuario, question_id ORDER BY nro_tentativa)"
_STUDENT_TIME_WINDOW = "(PARTITION BY usuario ORDER BY datahora)"

MOST_VOTED_OPTIONS = f"""
WITH votes AS (
    SELECT question_id, alternativa_escolhida, correct, count(*) AS total_votos
    FROM ({SCORED_ANSWERS}) WHERE alternativa_escolhida IS NOT NULL GROUP BY ALL
)
SELECT question_id, alternativa_escolhida, total_votos,
    total_votos - coalesce(max(total_votos) OVER rivals, 0) AS margin, correct AS is_key
FROM votes
WINDOW rivals AS (PARTITION BY question_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY margin >= 0
"""

VALID_VOTE_SHARES = f"""
SELECT question_id, {count_where(f"alternativa_escolhida IN {OPTIONS}")} AS valid_votes,
    count(a.id) FILTER (coalesce(alternativa_escolhida, '') = '') AS blank_votes,
    count(a.id) - valid_votes - blank_votes AS spoiled_votes,
    {percent("valid_votes", "count(a.id)")} AS valid_percent
FROM questions LEFT JOIN answers a USING (question_id)
GROUP BY question_id ORDER BY valid_votes, question_id
"""

SUBJECT_DIFFICULTY_ROLLUP = f"""
SELECT grain, assunto, dificuldade, total_respostas, acertos, total_questoes, students, taxa_acerto
FROM (
    SELECT ['both', 'assunto', 'dificuldade', 'total'][grouping(assunto, dificuldade) + 1] AS grain,
        assunto, dificuldade, {ACCURACY},
        count(DISTINCT question_id) AS total_questoes, count(DISTINCT usuario) AS students
    FROM ({SCORED_ANSWERS}) GROUP BY CUBE (assunto, dificuldade)
) WHERE total_respostas > 0
"""

SUBJECT_LEADERBOARDS = f"""
SELECT *, (row_number() OVER (PARTITION BY assunto ORDER BY {LEADERBOARD_ORDER}))::INT AS place
FROM (SELECT assunto, usuario, {SOLVED_AGGREGATES} FROM ({SCORED_ANSWERS}) GROUP BY ALL)
WHERE assunto IS NOT NULL AND usuario IS NOT NULL AND solved > 0
QUALIFY place <= 10
"""

STUDENT_REPORT_CARDS = f"""
WITH runs AS (
    SELECT usuario, assunto, question_id,
        list(correct ORDER BY nro_tentativa NULLS LAST, id) AS outcomes
    FROM ({SCORED_ANSWERS}) WHERE usuario IS NOT NULL GROUP BY ALL
), cards AS (
    SELECT usuario, assunto, count(*) AS total_questoes,
        {count_where("outcomes[1]")} AS first_correct,
        {count_where("outcomes[-1]")} AS last_correct,
        {percent("last_correct", "total_questoes")} AS score
    FROM runs GROUP BY usuario, assunto
)
SELECT * EXCLUDE (below, students), {percent("below", "students")} AS standing
FROM (
    SELECT *, rank() OVER (PARTITION BY assunto ORDER BY score) - 1 AS below,
        count(*) OVER (PARTITION BY assunto) AS students
    FROM cards
)
"""

ATTEMPT_LEARNING_CURVE = f"""
WITH runs AS (
    SELECT dificuldade, bool_or(correct) AS is_solved,
        coalesce(list_position(list(correct ORDER BY nro_tentativa), true), count(*)) AS length
    FROM ({_DISTINCT_ATTEMPTS}) GROUP BY usuario, question_id, dificuldade
), tries AS (
    SELECT dificuldade, try_no::INT AS try_no, count(*) AS reached,
        {count_where("try_no = length AND is_solved")} AS solved,
        {count_where("try_no = length AND NOT is_solved")} AS gave_up
    FROM (SELECT *, unnest(generate_series(1, length)) AS try_no FROM runs) GROUP BY ALL
)
SELECT *, {percent("sum(solved) OVER so_far", "max(reached) OVER so_far")} AS solved_percent
FROM tries WINDOW so_far AS (PARTITION BY dificuldade ORDER BY try_no)
"""

CHOICE_TRANSITIONS = f"""
WITH choices AS (
    SELECT *, IF(alternativa_escolhida IN {OPTIONS}, alternativa_escolhida, 'other') AS to_choice
    FROM ({_DISTINCT_ATTEMPTS})
), counted AS (
    SELECT question_id, from_choice, to_choice, count(*) AS moves
    FROM (SELECT *, lag(to_choice) OVER {_ATTEMPT_WINDOW} AS from_choice FROM choices)
    WHERE from_choice IS NOT NULL GROUP BY ALL
)
SELECT *, {percent("moves", "sum(moves) OVER departures")} AS move_percent
FROM counted WINDOW departures AS (PARTITION BY question_id, from_choice)
"""

QUESTION_DISCRIMINATION = f"""
WITH scores AS (
    SELECT question_id, correct::DOUBLE AS score,
        (sum(score) OVER student - score) / (count(*) OVER student - 1) AS rest
    FROM ({FIRST_ATTEMPTS})
    WINDOW student AS (PARTITION BY usuario) QUALIFY count(*) OVER student > 1
)
SELECT question_id, count(*) AS students, avg(score) AS facility, CASE
    WHEN count(DISTINCT score) = 1 OR count(DISTINCT rest) = 1 THEN NULL
    WHEN abs(corr(score, rest)) < 1e-9 THEN 0
    ELSE corr(score, rest) END AS discrimination
FROM scores GROUP BY question_id
"""

STUDY_SESSIONS = f"""
WITH marked AS (
    SELECT usuario, datahora, question_id, {CORRECT} AS correct, coalesce(
        datahora > lag(datahora) OVER {_STUDENT_TIME_WINDOW} + INTERVAL 30 MINUTES, true) AS opens
    FROM answers LEFT JOIN questions USING (question_id)
    WHERE usuario IS NOT NULL AND datahora IS NOT NULL
)
SELECT usuario, min(datahora) AS started, max(datahora) AS ended, count(*) AS total_respostas,
    count(DISTINCT question_id) AS total_questoes, {count_where("correct")} AS acertos
FROM (SELECT *, sum(opens::INT) OVER {_STUDENT_TIME_WINDOW} AS sitting FROM marked)
GROUP BY usuario, sitting
"""

WEEKLY_RETENTION = f"""
WITH weeks AS (
    SELECT usuario, date_trunc('week', datahora)::DATE AS monday,
        min(monday) OVER (PARTITION BY usuario) AS cohort_week
    FROM answers WHERE usuario IS NOT NULL AND datahora IS NOT NULL
), cohorts AS (SELECT cohort_week, count(DISTINCT usuario) AS cohort_size FROM weeks GROUP BY ALL)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_no,
    count(DISTINCT usuario) AS active, cohort_size,
    {percent("active", "cohort_size")} AS retained_percent
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week_no, cohort_size
"""

SHARED_WRONG_ANSWER_PAIRS = f"""
WITH mistakes AS (
    SELECT DISTINCT usuario, question_id, alternativa_escolhida, datahora FROM ({SCORED_ANSWERS})
    WHERE alternativa_escolhida IN {OPTIONS} AND alternativa_correta IN {OPTIONS} AND NOT correct
)
SELECT a.usuario AS usuario_a, b.usuario AS usuario_b,
    count(DISTINCT question_id) AS shared_questions,
    min(datahora) AS first_seen, max(datahora) AS last_seen
FROM mistakes a JOIN mistakes b USING (question_id, alternativa_escolhida, datahora)
WHERE a.usuario < b.usuario GROUP BY ALL HAVING shared_questions >= 3
"""

COPYING_GROUPS = f"""
WITH RECURSIVE pairs AS ({SHARED_WRONG_ANSWER_PAIRS}), linked AS (
    SELECT usuario_a AS usuario, usuario_b AS other FROM pairs
    UNION ALL SELECT usuario_b, usuario_a FROM pairs
), reachable(start, usuario) AS (
    SELECT usuario, usuario FROM linked
    UNION SELECT start, other FROM reachable JOIN linked USING (usuario)
)
SELECT start AS usuario, min(reachable.usuario) AS group_name, count(*) AS group_size,
    (SELECT count(*) FROM linked WHERE linked.usuario = start) AS links
FROM reachable GROUP BY start
"""
