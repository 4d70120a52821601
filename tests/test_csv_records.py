"""Large CSV files are read in splits, with the same records as when one task reads the file."""

import os
from functools import partial

import pytest

from callguard.reports import csv_source
from callguard.sources import csv_export
from callguard.sources.csv_records import FILE, PLACE, read_records

# Made-up records: quotes that span lines, blank lines, doubled quotes and stray ones, short and long records.
PIECES = [
    '1,plain,text', '2,"two\nlines",x', '3,"a ""quoted""\n\n, comma",""', '4,5" pipe,b"c', '5,"closed" early,"x\n"',
    '', '6,"""",', '7,"\n\n\n"', '8,"a\n,""b"",\n""",z', '9,only,three,four', '10,"tail ""\n"" tail",",\n,"', '"11",,"\r"',
]


@pytest.mark.parametrize("ends", ["\n", "\r\n"])
def test_splits_give_the_records_of_whole_files(spark, scratch, ends):
    for name, repeats in (("a", 40), ("b", 1), ("c", 7)):
        with open(f"{scratch}/{name}.csv", "w", newline="") as file:
            file.write("\n".join([" id ,note,other"] + PIECES * repeats).replace("\n", ends))
    whole = read_records(spark, scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 97)
    try:
        split = read_records(spark, scratch, whole_file=100)
        rows = split.orderBy(FILE, PLACE).drop(PLACE).collect()
        assert spark.read.text(scratch).rdd.getNumPartitions() > 50
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert split.columns == whole.columns
    assert rows == whole.orderBy(FILE, PLACE).drop(PLACE).collect()
    assert len(rows) == 48 * (len(PIECES) - 1)


def test_text_of_large_files_is_not_shuffled(spark, scratch, capsys):
    with open(f"{scratch}/a.csv", "w", newline="") as file:
        file.write("\n".join([" id ,note,other"] + PIECES * 20))
    whole = read_records(spark, scratch).orderBy(PLACE).drop(PLACE).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        split = read_records(spark, scratch, whole_file=100)
        assert split.orderBy(PLACE).drop(PLACE).collect() == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    capsys.readouterr()
    split.explain()
    plan = capsys.readouterr().out
    assert "from_csv" in plan and "hashpartitioning" not in plan


def test_a_large_export_reads_like_small_ones(spark, scratch, monkeypatch):
    # Made-up calls whose notes span lines; some cells hold missing-value tokens.
    calls = [f'{i},"note ""{i}""\n\nof the call",{"NA" if i % 3 else "N A"}' for i in range(60)]
    for name, part in (("one/a", calls), ("many/a", calls[:25]), ("many/b", calls[25:])):
        os.makedirs(f"{scratch}/{name[:-2]}", exist_ok=True)
        with open(f"{scratch}/{name}.csv", "w", newline="") as file:
            file.write("\n".join([" row_seq ,note,other"] + part))
    many = csv_source(spark, f"{scratch}/many").orderBy("row_seq").collect()
    monkeypatch.setattr(csv_export, "read_records", partial(read_records, whole_file=100))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        one = csv_source(spark, f"{scratch}/one")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert one.orderBy("row_seq").collect() == many
    assert [r.row_seq for r in many] == list(range(60))
    assert many[1].note == 'note "1"\n\nof the call' and many[1].other is None and many[0].other == "N A"
    # No file's text passes through one group: each row comes from the task that read it.
    assert "hashpartitioning" not in one._jdf.queryExecution().toString()
