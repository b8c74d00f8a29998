import gzip
import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, get, lit

from marketmill.functions.delimited import Dialect, OutputDialect
from marketmill.operators.records import file_records
from marketmill.sources.delimited import read_files
from marketmill.sources.export import (
    export_table,
    extract_partition_value,
    write_records,
)
from tests.support.frames import (
    assert_same_rows,
    create_df,
    setting,
    read_part_files_text,
)


def read_export_files(output):
    return [
        file.read_bytes()
        for file in sorted(Path(output.path_of("export")).glob("part-*"))
    ]


def test_write_records_writes_exact_text_and_overwrites_previous_output(spark, output):
    df = create_df(
        spark, "n int, a string, b string, c string", [(1, " é'\\\n", None, "")]
    )
    for dialect in (OutputDialect(), OutputDialect(";", "'", "\\", "\r\n")):
        write_records(df, output, "records", dialect)
    assert (
        read_part_files_text(output.path_of("records")) == "'1';' é\\'\\\\\n';;''\r\n"
    )


@pytest.mark.parametrize("header", [True, False])
def test_export_quotes_all_fields_without_trimming(spark, output, header):
    df = create_df(spark, "a string, b int, c boolean", [(' 5" \\ ', None, None)])
    df = df.toDF("a.1", "b", "b").coalesce(1)
    export_table(df, output, "export", header, names={"a.1": "size"})
    expected = '"size","b","b"\n' * header + '" 5"" \\ ","","false"\n'
    assert read_part_files_text(output.path_of("export")) == expected


@pytest.mark.parametrize(
    "dialect, header, record",
    [
        (
            OutputDialect("\t", "'", "\\", "\r\n"),
            "'n'\t'text'\r\n",
            "'{}'\t'é\\'\"\\\\'\r\n",
        ),
        (OutputDialect(quote=None, escape=None), "n,text\n", "{},é'\"\\\n"),
    ],
)
def test_every_exported_file_starts_with_header(spark, output, dialect, header, record):
    df = spark.range(3, numPartitions=3).toDF("n").withColumn("text", lit("é'\"\\"))
    export_table(df.filter("n > 0"), output, "export", dialect=dialect)
    expected = [header, header + record.format(1), header + record.format(2)]
    assert read_export_files(output) == [text.encode() for text in expected]


@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16BE"])
@pytest.mark.parametrize("source", ["values", "arrow", "parquet", "union", "nothing"])
def test_header_is_independent_of_query_plan(spark, output, source, encoding):
    values_df = spark.sql(f"VALUES {', '.join(f'({n})' for n in range(40))}").toDF("n")
    df = {
        "values": lambda: values_df,
        "arrow": lambda: create_df(spark, "n int", [(n,) for n in range(40)]),
        "parquet": lambda: output.replace_table("stored", values_df),
        "union": lambda: values_df.filter("n < 9").union(
            values_df.filter("n >= 9").orderBy("n")
        ),
        "nothing": lambda: values_df.filter("n < 0"),
    }[source]()
    with setting(spark, {"spark.sql.files.maxRecordsPerFile": 2}):
        export_table(df, output, "export", dialect=OutputDialect(encoding=encoding))
    files = [data.decode(encoding).splitlines() for data in read_export_files(output)]
    assert {lines[0] for lines in files} == {"\ufeff" * (encoding != "UTF-8") + '"n"'}
    written_values = sorted(
        int(line.strip('"')) for lines in files for line in lines[1:]
    )
    assert written_values == ([] if source == "nothing" else list(range(40)))


@pytest.mark.parametrize(
    "dialect",
    [OutputDialect(), OutputDialect("\t", "'", "\\"), OutputDialect("\\", "#", "#")],
)
@pytest.mark.parametrize("names", [["#a"], ['"\\', " b\n", "'"]])
def test_both_writers_produce_identical_bytes(spark, output, dialect, names):
    rng, alphabet = random.Random(1), "ab é😊,\t\\\"'#\r\n\0"
    rows = [
        ["".join(rng.choices(alphabet, k=n % 4)) for _ in names] for n in range(900)
    ]
    schema = ", ".join(f"c{index} string" for index in range(len(names)))
    df = create_df(spark, schema, rows).toDF(*names).coalesce(1)
    expected = "".join(dialect.record_of(fields) + "\n" for fields in [names, *rows])
    for bom in ("", "\ufeff"):
        export_table(
            df, output, "export", dialect=replace(dialect, byte_order_mark=bool(bom))
        )
        assert read_part_files_text(output.path_of("export")) == bom + expected


@pytest.mark.parametrize(
    "encoding, mark, arrives",
    [
        ("windows-1252", b"", "é€???"),
        ("KOI8-R", b"", "??ж??"),
        ("cp037", b"", "é??\x81?"),
        ("UTF-16LE", b"\xff\xfe", "é€ж\x81😊"),
        ("UTF-32BE", b"\0\0\xfe\xff", "é€ж\x81😊"),
    ],
)
def test_export_round_trips_except_for_unencodable_characters(
    spark, output, encoding, mark, arrives
):
    df = create_df(spark, "text string", [("é€ж\x81😊",), (' "\n\\',)]).coalesce(1)
    dialect = OutputDialect(line_end="\r\n", encoding=encoding)
    export_table(
        df, output, "export", header=False, dialect=dialect, compression="gzip"
    )
    (compressed,) = read_export_files(output)
    assert gzip.decompress(compressed) == mark + f'"{arrives}"\r\n" ""\n\\"\r\n'.encode(
        encoding
    )
    files_df = read_files(
        spark, output.path_of("export"), Dialect(escape=None), encoding=encoding
    )
    assert_same_rows(
        file_records(files_df).select("fields"), [([arrives],), ([' "\n\\'],)]
    )


@pytest.mark.parametrize(
    "encoding, header", [("UTF-8", 1), ("UTF-16LE", 1), ("UTF-16LE", 0)]
)
def test_partitioned_export_preserves_bom_header_and_row_order(
    spark, output, encoding, header
):
    values = [None, "a+b c", "", "50%/é=1"]
    partition_expr = get(lit(values), (col("id") % 4).cast("int"))
    df = spark.range(400, numPartitions=2).withColumns(
        {"by": partition_expr, "half": col("id") < 100}
    )
    dialect = OutputDialect(encoding=encoding)
    partition_cols = ["half", "by"]
    with setting(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        export_table(
            df,
            output,
            "export",
            bool(header),
            dialect=dialect,
            folder_by=partition_cols,
        )

    files = list(Path(output.path_of("export")).glob("half=*/by=*/part-*"))
    prefix = "\ufeff" * (encoding != "UTF-8") + '"id"\n' * header
    assert len(files) == 9
    for text in (file.read_bytes().decode(encoding) for file in files):
        ids = [int(line.strip('"')) for line in text.removeprefix(prefix).splitlines()]
        assert text.startswith(prefix) and ids == sorted(ids)
    records_df = file_records(
        read_files(spark, output.path_of("export"), encoding=encoding)
    )
    partition_value = extract_partition_value(col("path"), "by")
    actual_df = records_df.filter(col("record_no") > header).select(
        "fields", partition_value
    )
    assert_same_rows(actual_df, [([str(n)], values[n % 4] or None) for n in range(400)])


@pytest.mark.parametrize("folder_by", [[], ["by"]], ids=["flat", "subfolders"])
@pytest.mark.parametrize("header", [True, False])
@pytest.mark.parametrize(
    "encoding, end", [("UTF-8", "\n"), ("UTF-8", "\r\n"), ("UTF-16LE", "\n")]
)
def test_rows_per_file_preserves_bom_header_and_record_boundaries(
    spark, output, encoding, end, header, folder_by
):
    df = spark.range(12, numPartitions=2).withColumn("text", lit("a\nb"))
    df = df.withColumns({name: col("id") >= 4 for name in folder_by})
    layout = {"folder_by": folder_by, "rows_per_file": 3}
    dialect = OutputDialect(line_end=end, encoding=encoding)
    with setting(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        export_table(df, output, "export", header, dialect=dialect, **layout)

    first_task_chunks = (
        [[0, 1, 2], [3], [4, 5]] if folder_by else [[0, 1, 2], [3, 4, 5]]
    )
    prefix = "\ufeff" * (encoding != "UTF-8") + f'"id","text"{end}' * header
    expected = [
        prefix + "".join(f'"{n}","a\nb"{end}' for n in ids)
        for ids in [*first_task_chunks, [6, 7, 8], [9, 10, 11]]
    ]
    files = Path(output.path_of("export")).rglob("part-*")
    assert sorted(file.read_bytes().decode(encoding) for file in files) == sorted(
        expected
    )


def test_rejects_zero_rows_per_file_before_writing(spark, output):
    with pytest.raises(ValueError, match="at least one row"):
        export_table(spark.range(1), output, "export", rows_per_file=0)
    assert not Path(output.path).exists()


@pytest.mark.parametrize("separator", ["¦", "?"])
def test_rejects_separator_that_collides_with_replacement_character(separator):
    OutputDialect(separator, encoding="GB18030")
    with pytest.raises(ValueError, match="missing character"):
        OutputDialect(separator, encoding="KOI8-R")


@pytest.mark.parametrize(
    "encoding, mark",
    [("klingon", None), ("hex", None), ("UTF-16", None), ("KOI8-R", True)],
)
def test_rejects_unsupported_encoding_before_writing(encoding, mark):
    with pytest.raises(ValueError):
        OutputDialect(encoding=encoding, byte_order_mark=mark)
