import json
from decimal import Decimal

from pyspark.sql.functions import lit

from quizmill.operators.staging import (
    decode_answers,
    decode_questions,
    filter_loadable,
    scan_keyspace,
)
from quizmill.operators.submission import answer_outcomes_per_poll, submit
from quizmill.operators.uploads import (
    filter_accepted_elements,
    list_validation_errors,
    parse_uploads,
    filter_valid_elements,
)
from quizmill.schemas import ANSWER, QUESTION
from quizmill.sources.json_files import read_json_uploads
from quizmill.sources.store import OutputFolder
from quizmill.sources.tables import read_table
from tests.support.records import BASE_TIME, post, sent_answer, sent_question
from tests.support.tables import assert_same_rows, get_final_plan, make_dataframe, rows


def parse(spark, bodies):
    posts = make_dataframe(
        spark, "answer_posts", [post(seq, body) for seq, body in enumerate(bodies)]
    )
    return parse_uploads(posts, ANSWER)


def with_question_id(json_text):
    return json.dumps([sent_answer("ana", 12345, 1)]).replace("12345", json_text)


def test_body_must_be_standard_json_array(spark):
    # These request bodies are intentionally malformed.
    invalid_bodies = [
        None,
        "",
        " ",
        "null",
        '"[]"',
        "{}",
        "[",
        "[1,]",
        "[01]",
        "[NaN]",
        "['a']",
        "[/**/]",
    ]
    invalid_bodies += [
        '["a\tb"]',
        "[] x",
        "[]]",
        "[],",
        "[],1",
        "[],1]",
        "[] []",
        "\ufeff[]",
    ]
    errors = list_validation_errors(parse(spark, [*invalid_bodies, "[]", " \n[ ]\t"]))
    assert sorted(rows(errors)) == [
        (seq, 0, "", "bad_body") for seq in range(len(invalid_bodies))
    ]


def test_integer_fields_accept_whole_numbers_and_digit_strings(spark):
    accepted = {
        "2": 2,
        "2.0": 2,
        "200.00": 200,
        "2e2": 200,
        "1E18": 10**18,
        "-0": 0,
        '"+002"': 2,
        '"\\u0032"': 2,
        "9007199254740993.0": 2**53 + 1,
        "-9223372036854775808": -(2**63),
        '1, "question_id": 3': 3,
    }
    rejected = [
        "2.5",
        "25e-1",
        "1e400",
        "9223372036854775808",
        "9.223372036854775808e18",
        "true",
    ]
    rejected += ["null", "[2]", '"2.0"', '" 2"', '""', '3, "question_id": null']
    parsed = parse(spark, map(with_question_id, [*accepted, *rejected]))
    ids = rows(filter_valid_elements(parsed), "seq", "question_id")
    assert sorted(ids) == list(enumerate(accepted.values()))
    errors = rows(list_validation_errors(parsed), "field_name", "problem")
    assert errors == [("question_id", "bad_value")] * len(rejected)


def test_numeric_literals_are_validated_without_rounding(spark):
    literals = [
        "9007199254740993e0",
        "1234567890123456789e0",
        "9.223372036854775807e18",
        "1e-400",
    ]
    literals += [
        "1.00000000000000000001e0",
        "-9.223372036854775809e18",
        "1200e-2",
        "0e400",
        "-0.0e1",
    ]
    literals += ["7." + "0" * 2000, "7." + "0" * 50 + "1", "1" + "0" * 45 + "e-40"]
    expected_integers = [
        (seq, int(value))
        for seq, value in enumerate(map(Decimal, literals))
        if value == int(value) and -(2**63) <= value < 2**63
    ]
    decimal_overflow_literals = ["0e" + "9" * 30, "1e" + "9" * 30]
    parsed = parse(spark, map(with_question_id, literals + decimal_overflow_literals))
    assert sorted(rows(filter_valid_elements(parsed), "seq", "question_id")) == [
        *expected_integers,
        (len(literals), 0),
    ]
    assert set(rows(list_validation_errors(parsed), "field_name", "problem")) == {
        ("question_id", "bad_value")
    }


def test_parses_long_strings_long_field_names_and_deep_nesting(spark):
    valid_answer = sent_answer("ana", 1, 1)
    long_string = "x" * 21_000_000
    nested_body = json.dumps([{**valid_answer, "extra": "deep"}]).replace(
        '"deep"', "[" * 1500 + "]" * 1500
    )
    bodies = [
        [{**valid_answer, "extra": long_string}],
        [{**valid_answer, "usuario": long_string}],
        [{**valid_answer, long_string[:60_000]: 1}],
        nested_body,
    ]
    username_lengths = filter_valid_elements(parse(spark, bodies)).selectExpr(
        "seq", "length(usuario)"
    )
    assert sorted(rows(username_lengths)) == [
        (0, 3),
        (1, len(long_string)),
        (2, 3),
        (3, 3),
    ]


def test_fallback_parser_matches_spark_parser_on_typical_bodies(
    spark, awkward_dir, monkeypatch
):
    posts = read_table(spark, awkward_dir, "answer_posts")
    spark_parser_rows = rows(parse_uploads(posts, ANSWER))
    monkeypatch.setattr(
        "quizmill.operators.uploads.has_rounded_number", lambda *_: lit(True)
    )
    assert_same_rows(rows(parse_uploads(posts, ANSWER)), spark_parser_rows)


def test_validation_errors_identify_element_and_field(spark):
    valid_answer = sent_answer("ana", 1, 1)
    wrong_case_answer = {
        name.replace("usuario", "Usuario"): value
        for name, value in valid_answer.items()
    }
    elements = [
        None,
        json.dumps(valid_answer),
        {**wrong_case_answer, "datahora": 5},
        {**valid_answer, "extra": {"x": []}},
    ]
    parsed = parse(spark, [elements])
    assert sorted(
        rows(list_validation_errors(parsed), "pos", "field_name", "problem")
    ) == [
        (1, "", "not_object"),
        (2, "", "not_object"),
        (3, "datahora", "bad_value"),
        (3, "usuario", "missing"),
    ]
    assert rows(filter_valid_elements(parsed), "pos") == [(4,)]
    assert filter_accepted_elements(parsed).isEmpty()


def test_submit_writes_staged_records_rejections_and_replies(spark, tmp_path):
    posts = [
        post(30, [sent_question(9), sent_question(2, "d"), sent_question(3)]),
        post(10, [sent_question(3), "not a question"]),
        post(20, [sent_question(2, "b"), sent_question(1), sent_question(2, "c")]),
        post(40, []),
    ]
    submit(
        make_dataframe(spark, "question_posts", posts),
        QUESTION,
        OutputFolder(spark, str(tmp_path)),
    )

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name)).drop("part")

    assert sorted(rows(read_output("question_replies"))) == [
        (20, [(2,), (1,)], [(2,)]),
        (30, [(9,), (3,)], [(2,)]),
        (40, [], []),
    ]
    assert rows(read_output("refused_question_posts")) == [(10, 2, "", "not_object")]
    decoded = filter_loadable(
        decode_questions(read_output("staged_records.parquet"))
    ).select(*QUESTION.fields)
    assert [row.asDict() for row in sorted(decoded.collect())] == [
        sent_question(1),
        sent_question(2, "b"),
        sent_question(3),
        sent_question(9),
    ]


def test_answer_round_trips_through_staging(spark, tmp_path):
    answer = sent_answer(" a:b ", -7, 0, choice="")
    posts = make_dataframe(spark, "answer_posts", [post(1, [answer])])
    submit(posts, ANSWER, OutputFolder(spark, str(tmp_path)))
    decoded = decode_answers(read_table(spark, str(tmp_path), "staged_records")).first()
    assert decoded.record_key == "answer: a:b :-7:0"
    assert {name: decoded[name] for name in answer} == {**answer, "datahora": BASE_TIME}


def test_key_is_reusable_after_poll_unless_record_is_held(spark):
    valid_answer = sent_answer("ana", 1, 1)
    bad_date_answer = sent_answer("ana", 1, 1, time="yesterday")
    bodies = [
        [valid_answer, bad_date_answer],
        [valid_answer],
        [bad_date_answer],
        [valid_answer],
    ]
    posts = [post(poll, body, poll) for poll, body in enumerate(bodies, start=1)]
    elements = filter_accepted_elements(
        parse_uploads(make_dataframe(spark, "answer_posts", posts), ANSWER)
    )
    assert sorted(rows(answer_outcomes_per_poll(elements), "seq", "pos", "status")) == [
        (1, 1, "loaded"),
        (1, 2, "already_exists"),
        (2, 1, "loaded"),
        (3, 1, "held"),
        (4, 1, "already_exists"),
    ]


def test_json_uploads_are_sequenced_by_file_name(spark, tmp_path):
    for name, ids in {"b.json": [1], "a.json": [3, 2]}.items():
        (tmp_path / name).write_text(
            json.dumps([sent_question(n) for n in ids], indent=2)
        )
    parsed = parse_uploads(
        read_json_uploads(spark, str(tmp_path), first_seq=1), QUESTION
    )
    assert sorted(rows(parsed, "seq", "pos", "question_id")) == [
        (1, 1, 3),
        (1, 2, 2),
        (2, 1, 1),
    ]


def test_key_prefix_filter_is_pushed_down_to_parquet_scan(spark, sample_dir):
    staged = scan_keyspace(read_table(spark, sample_dir, "staged_records"), "question:")
    assert "StringStartsWith(record_key,question:)" in get_final_plan(
        staged.select("seq")
    )
