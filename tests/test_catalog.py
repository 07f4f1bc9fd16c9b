import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from inkwell.operators.documents import user_documents
from inkwell.functions import payloads
from inkwell.sources import catalog, documents_io
from inkwell.sources.tables import USER_DOCS, read_table
from inkwell.sources.versions import current_version, new_version, publish

T = dt.datetime(2024, 2, 2, 3, 4, 5, tzinfo=dt.timezone.utc)


def test_create_insert_defaults_and_reset(spark, tmp_path):
    base = str(tmp_path / "db")
    catalog.create_tables(spark, base)
    assert read_table(spark, base, "users").count() == 0
    # Made-up account rows naming only some columns; one sets bio to NULL explicitly.
    rows = spark.createDataFrame([(1, "ann", "a@x", None), (2, "bob", "b@x", "hi")],
                                 "user_id long, username string, email string, bio string")
    catalog.bulk_insert(rows, base, "users", load_time=T)
    got = read_table(spark, base, "users").orderBy("user_id").collect()
    assert [r.is_active for r in got] == [True, True]
    assert got[0].bio is None and got[1].bio == "hi" and got[0].avatar_url is None
    assert got[0].created_at == T.replace(tzinfo=None) == got[0].updated_at
    comments = spark.createDataFrame([(1, 1, 1, "c")], "comment_id long, user_id long, post_id long, content string")
    catalog.bulk_insert(comments, base, "comments", load_time=T)
    assert read_table(spark, base, "comments").first().is_deleted is False
    before = read_table(spark, base, "users")
    catalog.reset_tables(spark, base)
    assert read_table(spark, base, "users").count() == 0 == read_table(spark, base, "comments").count()
    assert before.count() == 2  # whoever reads the old tables may finish
    catalog.bulk_insert(rows.limit(1), base, "users", load_time=T)
    assert read_table(spark, base, "users").count() == 1
    with pytest.raises(AnalysisException):
        catalog.create_tables(spark, base)


def test_a_version_is_seen_only_once_it_is_published(spark, tmp_path):
    base = str(tmp_path / "db")
    catalog.create_tables(spark, base)
    rows = spark.createDataFrame([(1, "ann")], "user_id long, username string")
    for number in (1, 2):
        version = new_version(base)
        catalog.create_tables(spark, version)
        catalog.bulk_insert(rows.withColumn("user_id", F.lit(number)), version, "users", load_time=T)
        assert read_table(spark, base, "users").where(F.col("user_id") == number).isEmpty()  # a load that broke off would stay so
        publish(spark, base, version)
        assert [r.user_id for r in read_table(spark, base, "users").collect()] == [number]
    assert current_version(spark, base) == version
    with pytest.raises(ValueError):
        publish(spark, base, str(tmp_path / "elsewhere"))


def test_views_scan_with_sql(spark, data_root):
    import os
    d = os.path.join(data_root, "sf0.001")
    df = catalog.view_scan(spark, d)
    assert df.count() == spark.sql("SELECT COUNT(*) FROM post_details").first()[0] > 0
    assert spark.sql("SELECT * FROM comment_details").count() > 0


def test_documents_round_trip_as_json(spark, data_root, tmp_path):
    import os
    users = read_table(spark, os.path.join(data_root, "sf0.001"), "users")
    docs = user_documents(users)
    for fmt in ("parquet", "json"):
        path = str(tmp_path / fmt)
        documents_io.write_documents(docs, path, fmt)
        back = documents_io.read_documents(spark, path, "users", fmt)
        assert back.schema == USER_DOCS
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, docs.collect()))


def test_payload_json_round_trip(spark):
    df = spark.createDataFrame([(7, "ann", T)], "userId long, username string, loginTime timestamp")
    text = df.select(payloads.encode(F.struct("*")).alias("j")).first().j
    assert text == '{"userId":7,"username":"ann","loginTime":"2024-02-02T03:04:05Z"}'
    # The second payload is deliberately truncated JSON, made up for the test.
    back = spark.createDataFrame([(text,), ('{"userId":', )], "j string").select(
        payloads.decode(F.col("j"), payloads.SESSION).alias("s")).collect()
    assert back[0].s.userId == 7 and back[0].s.loginTime == T.replace(tzinfo=None)
    assert back[1].s is None or back[1].s.userId is None
    arr = spark.createDataFrame([([1, 2],), ([],)], "a array<long>").select(
        payloads.first_element(F.col("a")).alias("x")).collect()
    assert [r.x for r in arr] == [1, None]


def test_scale_settings_size_partitions():
    from inkwell.session import scale_settings
    conf = scale_settings(100 * 1024 ** 4, total_cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert scale_settings(10, total_cores=8)["spark.sql.shuffle.partitions"] == "16"


def test_command_line_runs_a_job(spark, data_root, tmp_path, capsys):
    import os
    from inkwell.__main__ import main
    out = str(tmp_path / "counts")
    main(["plans.relational.table_counts", os.path.join(data_root, "sf0.001"), "--out", out])
    row = spark.read.parquet(out).first()
    assert row.has_data and row.user_count > 0
    main(["plans.relational.most_liked", os.path.join(data_root, "sf0.001"), "--show", "5"])
    assert "like_count" in capsys.readouterr().out
