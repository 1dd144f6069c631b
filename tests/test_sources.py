import os
import tempfile

from bramble.plans.places import flatten_place_pages
from bramble.plans.survey import survey_folder_ingest
from bramble.sources.pages import flatten_json_pages
from pyspark.sql import types as T

ITEM = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


def test_flatten_reports_failed_pages(spark):
    # made-up service responses for the test: two good pages, an empty one and three failures
    pages = spark.createDataFrame([
        ("a", '{"data":[{"id":1,"name":"Oslo"},{"id":2,"name":"Bergen"}],"metadata":{"currentOffset":0,"totalCount":3}}'),
        ("b", '{"data":[{"id":3,"name":"Tromsø"}],"metadata":{"currentOffset":2,"totalCount":3}}'),
        ("c", '{"data":[],"metadata":{"currentOffset":0,"totalCount":0}}'),
        ("d", '{"errors":[{"code":"ACCESS_DENIED","message":"quota used up"}]}'),
        ("e", '{"message":"You are not subscribed to this API."}'),
        ("f", "<html>bad gateway</html>"),
    ], "request string, body string")
    got = {(r.request, r.ok, r.position, r.id, r.name, r.total_count, r.error)
           for r in flatten_json_pages(pages, ITEM, keep=["request"]).collect()}
    assert got == {
        ("a", True, 0, 1, "Oslo", 3, None), ("a", True, 1, 2, "Bergen", 3, None),
        ("b", True, 0, 3, "Tromsø", 3, None),
        ("c", True, None, None, None, 0, None),
        ("d", False, None, None, None, None, "quota used up"),
        ("e", False, None, None, None, None, "You are not subscribed to this API."),
        ("f", False, None, None, None, None, "response is not JSON"),
    }


def test_flatten_place_pages_reads_all_place_fields(spark):
    body = ('{"data":[{"id":7,"wikiDataId":"Q1","type":"CITY","name":"Lyon","city":"Lyon",'
            '"countryCode":"FR","regionCode":"ARA","latitude":45.76,"longitude":4.83,"population":513275}],'
            '"metadata":{"currentOffset":0,"totalCount":1}}')
    r = flatten_place_pages(spark.createDataFrame([("q", body)], "request string, body string")).collect()
    assert len(r) == 1 and r[0].ok and r[0].population == 513275 and r[0].latitude == 45.76


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_folder_ingest_reads_every_export(spark):
    from bramble.operators.cleaning import RAW_SURVEY_COLUMNS
    folder = tempfile.mkdtemp(prefix="bramble-exports-")
    header = ",".join(RAW_SURVEY_COLUMNS)

    def row(age, country, comment):
        vals = ["2014-08-27 11:29:31", age, "Female", country] + ["No"] * (len(RAW_SURVEY_COLUMNS) - 5) + [comment]
        return ",".join(vals)
    # made-up survey answers for the test; one comment spans two lines inside quotes
    _write(os.path.join(folder, "week1.csv"), "\n".join([header, row("37", "France", "NA"),
                                                         row("44", "Japan", '"first line\nsecond, line"')]) + "\n")
    _write(os.path.join(folder, "week2.csv"), "\n".join([header, row("N/A", "Chile", "")]) + "\n")
    _write(os.path.join(folder, "notes.txt"), "not an export\n")
    got = sorted((r.source_file, r.Age, r.Country, r.comments)
                 for r in survey_folder_ingest(spark, folder).collect())
    assert got == [("week1.csv", "37", "France", None), ("week1.csv", "44", "Japan", "first line\nsecond, line"),
                   ("week2.csv", None, "Chile", None)]


def test_folder_without_csv_raises(spark):
    import pytest
    folder = tempfile.mkdtemp(prefix="bramble-exports-")
    _write(os.path.join(folder, "notes.txt"), "nothing\n")
    with pytest.raises(FileNotFoundError):
        survey_folder_ingest(spark, folder)


def test_mirror_follows_the_table_and_reports_changes(spark):
    from bramble.sources.mirror import read_mirror, sync_mirror
    schema = "id long, name string, height double, population long"
    folder = tempfile.mkdtemp(prefix="bramble-mirror-")
    nan = float("nan")

    def sync(*rows):
        changes = sync_mirror(spark.createDataFrame(rows, schema), folder, "id")
        assert repr(sorted(map(tuple, read_mirror(spark, f"{folder}/table").collect()))) == repr(sorted(rows))
        return sorted(map(tuple, changes.collect()))

    assert sync((1, "a", nan, None), (2, "b", 1.0, 5)) == [(1, "insert", None), (2, "insert", None)]
    assert sync((1, "a", nan, None), (2, "b", 1.0, 5)) == []
    assert sync((1, "A", nan, 7), (3, None, None, None)) == \
        [(1, "update", "name,population"), (2, "delete", None), (3, "insert", None)]
    assert sync() == [(1, "delete", None), (3, "delete", None)]
    assert sync() == []


def test_sql_dump_with_odd_text(spark):
    from bramble.sources.sql_dump import import_dump
    folder, out = tempfile.mkdtemp(prefix="bramble-dump-"), tempfile.mkdtemp(prefix="bramble-tables-")
    # a dump made up for the test
    with open(f"{folder}/dump.sql", "w", newline="\r\n") as f:
        f.write(r"""-- MySQL dump
/*!40101 SET NAMES utf8 */;
CREATE TABLE `notes` (
  `id` int NOT NULL AUTO_INCREMENT,
  `day` date DEFAULT NULL,
  `weight` decimal(5,2) NOT NULL,
  `note` varchar(50) DEFAULT 'a, `b`',
  PRIMARY KEY (`id`)
) ENGINE=InnoDB;
INSERT INTO `notes` VALUES (9000000000,'2024-02-29',7.50,'it\'s (1,2); \\n\n\"x\"'),(2,NULL,-1.00,'NULL'),(3,NULL,0.00,NULL),(4,NULL,1.00,'');
INSERT INTO `notes` VALUES (5,NULL,1.00,'),(6,');
CREATE TABLE `empty` (
  `id` int NOT NULL
);
""" + "INSERT INTO `notes` VALUES (7,NULL,1.00,'" + r"\'(" * 50_000 + "');\n")
    tables = import_dump(spark, folder, out)
    rows = sorted((r["id"], str(r["day"]), str(r["weight"]), r["note"]) for r in tables["notes"].collect())
    assert rows == [(2, "None", "-1.00", "NULL"), (3, "None", "0.00", None), (4, "None", "1.00", ""),
                    (5, "None", "1.00", "),(6,"), (7, "None", "1.00", "'(" * 50_000),
                    (9000000000, "2024-02-29", "7.50", "it's (1,2); \\n\n\"x\"")]
    assert tables["empty"].columns == ["id"] and tables["empty"].isEmpty()
