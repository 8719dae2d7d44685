import pytest

from feedlens.operators.parse import POST_COLUMNS, REJECT_REASONS, parse_lines
from tests import brute
from tests.conftest import data_dir

B = '"id":1,"user":{"id":2,"followers_count":3},"timestamp_ms":"4"'

# Hand-written lines covering every rule; all values are invented.
CASES = [
    ("{%s}" % B, None),
    ('{%s,"retweeted":true}' % B, None),
    ('{%s,"retweeted_status":{"user":{"id":null}}}' % B, None),
    ('{%s,"lang":"EN"}' % B, None),
    ('{%s,"lang":""}' % B, None),
    ('{%s,"text":5}' % B, None),
    ("{%s} x" % B, None),
    ('{"id":"12","user":{"id":2,"followers_count":3},"timestamp_ms":"4"}', None),
    ('{"id":1.9,"user":{"id":2,"followers_count":3},"timestamp_ms":"4"}', None),
    ('{"id":"-7","user":{"id":2,"followers_count":3},"timestamp_ms":4}', None),
    ('{"id":1e3,"user":{"id":2,"followers_count":3},"timestamp_ms":"4"}', None),
    ("{'id':1,'user':{'id':2,'followers_count':3},'timestamp_ms':'4'}", "malformed_json"),
    ('{"id":null,"user":{"id":2,"followers_count":3},"timestamp_ms":"4"}', "invalid_id"),
    ('{"id":true,"user":{"id":2,"followers_count":3},"timestamp_ms":"4"}', "invalid_id"),
    ('{"id":" 12","user":{"id":2,"followers_count":3},"timestamp_ms":"4"}', "invalid_id"),
    ('{"id":"x","user":{"id":2,"followers_count":3},"timestamp_ms":"4"}', "invalid_id"),
    ('{"id":[7],"user":{"id":2,"followers_count":3},"timestamp_ms":"4"}', "invalid_id"),
    ('{"id":"1.9","user":{"id":2,"followers_count":3},"timestamp_ms":"4"}', "invalid_id"),
    ('{"id":9223372036854775808,"user":{"id":2,"followers_count":3},"timestamp_ms":"4"}', "invalid_id"),
    ('{"id":1', "malformed_json"),
    (" ", "malformed_json"),
    ("{%s,\"id\":2}" % B, "malformed_json"),
    ("null", "not_object"),
    ("[1]", "not_object"),
    ('{"text":null}', "missing_id"),
    ('{%s,"text":null}' % B, "invalid_text"),
    ('{%s,"text":{"a":1}}' % B, "invalid_text"),
    ('{"id":1}', "missing_user"),
    ('{"id":1,"user":null}', "invalid_user"),
    ('{"id":1,"user":"bob"}', "invalid_user"),
    ('{"id":1,"user":{}}', "missing_user_id"),
    ('{"id":1,"user":{"id":null}}', "invalid_user_id"),
    ('{"id":1,"user":{"id":2,"name":null}}', "invalid_user_name"),
    ('{"id":1,"user":{"id":2}}', "missing_followers_count"),
    ('{"id":1,"user":{"id":2,"followers_count":"4.2K"}}', "invalid_followers_count"),
    ('{"id":1,"user":{"id":2,"followers_count":3}}', "missing_timestamp_ms"),
    ('{"id":1,"user":{"id":2,"followers_count":3},"timestamp_ms":null}', "invalid_timestamp_ms"),
    ('{%s,"retweeted_status":null}' % B, "invalid_retweet"),
    ('{%s,"retweeted_status":[]}' % B, "invalid_retweet"),
    ('{%s,"retweeted_status":{}}' % B, "missing_retweet_user"),
    ('{%s,"retweeted_status":{"user":1}}' % B, "invalid_retweet_user"),
    ('{%s,"retweeted_status":{"user":{}}}' % B, "missing_retweet_user_id"),
    ('{%s,"retweeted_status":{"user":{"id":"x"}}}' % B, "invalid_retweet_user_id"),
    ('{%s,"retweeted_status":{"user":{"id":"n/a"}}}' % B, "invalid_retweet_user_id"),
    ('{%s,"retweeted_status":{"user":{"id":9,"name":null}}}' % B, "invalid_retweet_user_name"),
    ('{%s,"lang":null}' % B, "invalid_lang"),
    ('{%s,"lang":["en"]}' % B, "invalid_lang"),
]


def test_cases_cover_every_reason():
    assert {reason for _, reason in CASES if reason} == set(REJECT_REASONS)
    assert len(REJECT_REASONS) == 21


def _parse(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string")
    return {r["line_id"]: r.asDict() for r in parse_lines(df).collect()}


def test_reasons_follow_the_rules(spark):
    got = _parse(spark, [line for line, _ in CASES])
    for i, (line, expected) in enumerate(CASES):
        assert got[i]["reject_reason"] == expected, line
        assert brute.judge(line)[0] == expected, line


def test_complete_retweet_fields(spark):
    # An invented retweet carrying decoys that must be ignored.
    line = (
        '{"id":1000000000000000001,"id_str":"9","text":"hola","retweeted":false,'
        '"user":{"id":42,"name":"ana","followers_count":"17","lang":"es"},'
        '"timestamp_ms":"1759708800123","retweeted_status":{"id":5,"lang":"fr","text":"x",'
        '"user":{"id":77,"name":"bo"}},"lang":"en"}'
    )
    row = _parse(spark, [line])[0]
    assert row["reject_reason"] is None
    assert row["post_id"] == 1000000000000000001
    assert (row["text"], row["user_id"], row["user_name"], row["followers_count"]) == ("hola", 42, "ana", 17)
    assert (row["is_retweet"], row["retweeted_user_id"], row["retweeted_user_name"]) == (True, 77, "bo")
    assert (row["timestamp_ms"], row["lang"]) == (1759708800123, "en")


def test_optional_fields_and_defaults(spark):
    rows = _parse(spark, [
        '{"id":1,"user":{"id":2,"followers_count":3,"lang":"es"},"timestamp_ms":"4",'
        '"retweeted_status":{"lang":"fr","user":{"id":null}}}',
        "{%s}" % B,
        '{%s,"text":5,"lang":true}' % B,
    ])
    assert rows[0]["text"] is None and rows[0]["lang"] is None and rows[0]["user_name"] is None
    assert rows[0]["is_retweet"] is True and rows[0]["retweeted_user_id"] == 0
    assert rows[1]["is_retweet"] is False and rows[1]["retweeted_user_id"] == 0
    assert rows[2]["text"] == "5" and rows[2]["lang"] == "true"


def test_number_forms_of_ids(spark):
    rows = _parse(spark, [
        '{"id":1e3,"user":{"id":"+5","followers_count":2.9},"timestamp_ms":"4"}',
        '{"id":-1.9,"user":{"id":2,"followers_count":3},"timestamp_ms":4.5}',
    ])
    assert (rows[0]["post_id"], rows[0]["user_id"], rows[0]["followers_count"]) == (1000, 5, 2)
    assert (rows[1]["post_id"], rows[1]["timestamp_ms"]) == (-1, 4)


def test_empty_lines_are_dropped(spark):
    rows = _parse(spark, ["", " ", "{%s}" % B])
    assert set(rows) == {1, 2}


def test_rejected_rows_have_no_post_columns(spark):
    rows = _parse(spark, ['{"id":1}'])
    assert all(rows[0][c] is None for c in POST_COLUMNS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_plain_python_rules_on_whole_table(spark, scale):
    lines = spark.read.parquet(data_dir(scale) + "/feed_lines.parquet")
    got = {r["line_id"]: r.asDict() for r in parse_lines(lines).drop("value", "source_file", "line_no").collect()}
    expected_ids = set()
    mismatches = []
    for r in lines.select("line_id", "value").toLocalIterator():
        if r["value"] == "":
            continue
        expected_ids.add(r["line_id"])
        reason, post = brute.judge(r["value"])
        row = got[r["line_id"]]
        if row["reject_reason"] != reason:
            mismatches.append((r["line_id"], reason, row["reject_reason"]))
        elif post is not None:
            for c in POST_COLUMNS:
                if post[c] != row[c]:
                    mismatches.append((r["line_id"], c, post[c], row[c]))
    assert set(got) == expected_ids
    assert mismatches == []


def test_numbers_keep_their_characters(spark):
    """Numbers where text belongs come out as written; those inside strings and other fields don't matter."""
    post = '{{"id":1,"text":{},"user":{{"id":2,"followers_count":3,"name":{},"x":[1.50,"a: 2.0, \\"3.0"]}},"timestamp_ms":"4","lang":{}}} 1.0'
    cases = [("1.10", "1e3", "-0"), ("12345678901234567890.50", "-7", "1E+2"), ('"1.10"', '"\\u00e9 1.0"', "true"), ("0.0", '"say \\"1.5\\""', '"-"')]
    lines = spark.createDataFrame([(i, post.format(*case)) for i, case in enumerate(cases)], "line_id long, value string")
    expected = [("1.10", "1e3", "-0"), ("12345678901234567890.50", "-7", "1E+2"), ("1.10", "é 1.0", "true"), ("0.0", 'say "1.5"', "-")]
    got = parse_lines(lines).orderBy("line_id").select("text", "user_name", "lang").collect()
    assert [tuple(r) for r in got] == expected
