"""DuckDB SQL reference queries for the seven reports and their export."""

from quizmill.functions.sql import BY_NAME, count_where, percent, rounded_ratio
from quizmill.operators.sql import ATTEMPT_GAPS, KEY, SCORED_ANSWERS

ACCURACY = f"""
    count(*) AS total_respostas, {count_where("correct")} AS acertos,
    {percent(count_where("correct"), "count(*)")} AS taxa_acerto
"""
GAPS = f"SELECT * FROM ({ATTEMPT_GAPS}) WHERE segundos_resposta IS NOT NULL"

_MEAN_SECONDS = (
    f"{rounded_ratio('sum(segundos_resposta)', 'count(*)')} AS tempo_medio_segundos"
)
_MEAN_MINUTES = (
    f"{rounded_ratio('sum(segundos_resposta)', '60 * count(*)')} AS tempo_medio_minutos"
)

VOTE_DISTRIBUTION = f"""
WITH votes AS (
    SELECT question_id, alternativa_escolhida, count(*) AS total_votos FROM answers GROUP BY ALL
), totals AS (SELECT question_id, count(*) AS all_votes FROM answers GROUP BY ALL)
SELECT question_id, question_text, alternativa_escolhida, total_votos,
    {percent("total_votos", "all_votes")} AS percentual_votos
FROM votes JOIN totals USING (question_id) JOIN questions USING (question_id)
ORDER BY question_id, total_votos DESC, alternativa_escolhida NULLS FIRST
"""

QUESTION_ACCURACY = f"""
WITH totals AS (SELECT question_id, {ACCURACY} FROM ({SCORED_ANSWERS}) GROUP BY ALL)
SELECT question_id, question_text, dificuldade, assunto, total_respostas, acertos, taxa_acerto
FROM totals JOIN questions USING (question_id)
ORDER BY taxa_acerto DESC, question_id
"""

QUESTION_PARTICIPATION = f"""
WITH students AS (SELECT DISTINCT usuario FROM answers WHERE usuario IS NOT NULL),
runs AS (SELECT question_id, usuario, count(*) AS length FROM answers GROUP BY ALL)
SELECT question_id, question_text, dificuldade, assunto,
    coalesce(sum(length), 0)::BIGINT AS total_respostas, count(usuario) AS usuarios_responderam,
    {percent("count(usuario)", "(SELECT count(*) FROM students)")} AS percentual_participacao
FROM questions LEFT JOIN runs USING (question_id)
GROUP BY 1, 2, 3, 4 ORDER BY total_respostas, question_id
"""

QUESTION_RESPONSE_TIME = f"""
SELECT question_id, question_text, dificuldade, {_MEAN_SECONDS}, {_MEAN_MINUTES}
FROM ({GAPS}) JOIN questions USING (question_id)
GROUP BY ALL ORDER BY tempo_medio_segundos, question_id
"""

STUDENT_FINAL_RANK = f"""
WITH students AS (
    SELECT usuario, {ACCURACY}, {_MEAN_SECONDS}
    FROM ({SCORED_ANSWERS}) JOIN ({GAPS}) USING ({KEY}) GROUP BY ALL
)
SELECT *, {rounded_ratio("tempo_medio_segundos * 100", "6000")} AS tempo_medio_minutos,
    row_number() OVER (ORDER BY taxa_acerto DESC, tempo_medio_segundos, {BY_NAME}) AS rank_final
FROM students ORDER BY rank_final
"""

STUDENT_ACCURACY_RANK = f"""
SELECT usuario, {ACCURACY},
    row_number() OVER (ORDER BY {count_where("correct")} / count(*) DESC, {BY_NAME}) AS rank_acertos
FROM ({SCORED_ANSWERS}) GROUP BY usuario ORDER BY rank_acertos
"""

STUDENT_SPEED_RANK = f"""
SELECT usuario, count(DISTINCT question_id) AS total_questoes, {_MEAN_SECONDS}, {_MEAN_MINUTES},
    row_number() OVER (ORDER BY sum(segundos_resposta) / count(*), {BY_NAME}) AS rank_velocidade
FROM ({GAPS}) GROUP BY usuario ORDER BY rank_velocidade
"""


def _control_totals(name: str, query: str, value_col: str, text_col: str) -> str:
    return f"""
    SELECT '{name}' AS report,
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE {query})) AS header,
        count(*) AS row_count, coalesce(sum({value_col}), 0) AS value_sum,
        coalesce(sum(length({text_col})), 0)::BIGINT AS text_length
    FROM ({query})
    """


EXPORT_REPORT_CSV = " UNION ALL ".join(
    _control_totals(*report)
    for report in [
        ("vote_distribution", VOTE_DISTRIBUTION, "percentual_votos", "question_text"),
        ("question_accuracy", QUESTION_ACCURACY, "taxa_acerto", "question_text"),
        (
            "question_participation",
            QUESTION_PARTICIPATION,
            "percentual_participacao",
            "question_text",
        ),
        (
            "question_response_time",
            QUESTION_RESPONSE_TIME,
            "tempo_medio_segundos",
            "question_text",
        ),
        ("student_final_rank", STUDENT_FINAL_RANK, "taxa_acerto", "usuario"),
        ("student_accuracy_rank", STUDENT_ACCURACY_RANK, "taxa_acerto", "usuario"),
        ("student_speed_rank", STUDENT_SPEED_RANK, "tempo_medio_segundos", "usuario"),
    ]
)
