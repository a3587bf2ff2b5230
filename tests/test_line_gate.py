"""Lines of the business export that hide text behind a closing bracket."""

import pytest

from footfall.sources.business import classify_lines


@pytest.mark.parametrize(("line", "kind"), [
    ('{"business_id":"a"}', "valid"),
    ('{"business_id":"a","hours":[{"x":1}]}', "valid"),
    ('{"business_id":"a}]"}', "valid"),
    ('{"business_id":"a"}]', "malformed"),
    ('{"business_id":"a"}] x', "malformed"),
    ('{"business_id":"a"}] {"business_id":"b"}', "malformed"),
    ('{"business_id":"a"}} x', "malformed"),
])
def test_text_after_the_object(spark, line, kind):
    rows = spark.createDataFrame([(1, bytearray(line.encode()))], "line_no bigint, line binary")
    assert classify_lines(rows).first()["line_kind"] == kind
