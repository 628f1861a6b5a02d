import random
from collections import Counter

import corpus_pipeline
from quizmill.plans.scratch import materialize
from tests.llm.support import LABELS_SCHEMA, documents, generate_text, table
from tests.support.tables import rows


def write_corpus(spark, data_dir, docs, labels, items):
    documents(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, LABELS_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")
    table(spark, "item_id bigint, text string", items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    item = generate_text(rng, 30)
    clean = [
        (n, generate_text(rng, 120), "large" if n < 160 else None) for n in range(200)
    ]
    junk = [
        (n, generate_text(rng, 99).upper().replace(" ", "$$ "), "large")
        for n in range(200, 250)
    ]
    blank = [(n, rng.choice([None, ""]), None) for n in range(250, 270)]
    duplicates = [(300, clean[0][1], None), (301, f"{clean[1][1]} The end.", "large")]
    contaminated = (400, f"{generate_text(rng, 90)} {item}", "large")
    labels = [(n, int(n < 200)) for n in range(270)]
    records = [*clean, clean[5], *junk, *blank, *duplicates, contaminated]
    data_dir = write_corpus(spark, tmp_path, records, labels, [(1, item)])

    docs, id_counts = documents(spark, records), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == documents(spark, []).columns
        docs = materialize(stage(spark, docs, data_dir))
        id_counts[name] = Counter(doc_id for (doc_id,) in rows(docs, "doc_id"))

    assert id_counts["quality"] == Counter([*range(200), 5, 300, 301, 400])
    assert id_counts["near_duplicates"] == Counter([*range(200), 400])
    assert id_counts["decontamination"] == Counter(range(200))
    assert {id_counts["mixing"][n] for n in range(160, 200)} == {3}
    assert abs(sum(id_counts["mixing"][n] for n in range(160)) - 80) <= 1
    assert id_counts["tokens"] == id_counts["mixing"]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
