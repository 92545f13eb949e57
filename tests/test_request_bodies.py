"""Odd request bodies and clean tables, made up for the test."""

import pytest

from kontor.operators.audit import integrity_audit
from kontor.sources.requests import is_json_object


@pytest.mark.parametrize("body, valid", [
    ('{"a": 1}', True), (' {"a": {"b": [1, 2]}} ', True), ("{}", True),
    ('{"a":1} xyz', False), ('{"a":1}}', False), ("{'a':1}", False), ('{"a":1', False),
    ("""{"a":'x'}""", False), ("""{"a":1,'b':2}""", False), ('{"a":["x\ny"]}', False),
    ('{"a":NaN}', False), ('{"a":"it\'s"}', True),
    ("[1]", False), ("1", False), ("", False), (None, False)])
def test_only_whole_json_objects_are_valid(spark, body, valid):
    rows = spark.createDataFrame([(body,)], "body string")
    assert rows.select(is_json_object(rows["body"])).first()[0] is valid


def test_audit_of_tables_without_rows_reports_nothing(spark, small, tmp_path):
    import os
    for name in os.listdir(small):
        if name.endswith(".parquet"):
            (spark.read.parquet(os.path.join(small, name)).limit(0)
             .write.parquet(str(tmp_path / "tables" / name)))
    assert integrity_audit(spark, str(tmp_path / "tables"),
                           str(tmp_path / "out")).count() == 0
