import bz2
import gzip
import random
import re
import zlib
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import substring_index

from marketmill.functions.charsets import Charset
from marketmill.functions.delimited import Dialect
from marketmill.operators.records import file_records
from marketmill.plans.files import handling, imports
from marketmill.sources import byte_ranges, delimited, file_parts
from tests.support import delimited_model
from tests.support.frames import (
    assert_same_rows,
    get_executed_plan,
    get_max_partition_fraction,
    setting,
)

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": 400,
    "spark.sql.files.openCostInBytes": 0,
}
COMPRESSORS = {
    "csv": bytes,
    "gz": lambda data: gzip.compress(data[:7]) + gzip.compress(data[7:]),
    "deflate": zlib.compress,
    "bz2": bz2.compress,
    "zst": partial(pa.compress, codec="zstd", asbytes=True),
}


def write_input_files(tmp_path, **bodies):
    input_dir = tmp_path / "delivered"
    input_dir.mkdir()
    for name, body in bodies.items():
        (input_dir / name).write_bytes(
            body if isinstance(body, bytes) else body.encode()
        )
    return str(input_dir)


def file_name_column():
    return substring_index("path", "/", -1)


@pytest.mark.parametrize(
    "whole_file_bytes, encoding, mode",
    [
        (10**6, "utf-8", None),
        (100, "utf-8", None),
        (100, "utf-16le", "strict"),
        (100, "utf-16be", "keep_space"),
    ],
)
def test_records_are_independent_of_file_splits(
    spark, tmp_path, whole_file_bytes, encoding, mode
):
    rng = random.Random(9)
    # Use random text so block boundaries fall inside quotes, escapes and line endings. In UTF-16
    # the first three characters contain a line feed byte.
    alphabet = ["Ċ", "ਅ", "😊", " ", ",", ",", '"', "\\", "\n", "\n", "\r\n", "\r"]
    bodies = {f"noise{n}": "".join(rng.choices(alphabet, k=900)) for n in range(4)}
    bodies["long_field"] = '12" preamble\n"' + "line\n" * 300 + '",end\nlast'
    bodies["never_closed"] = 'preamble\nfirst\n"' + "line\n" * 300
    bodies["open_at_once"] = 'preamble\n"' + "line\n" * 300
    bodies["small"] = "preamble\na,b"

    expected_records, expected_errors = [], []
    for name, body in bodies.items():
        dialect = {
            "sep_char": ",",
            "quote_char": '"',
            "escape_char": "\\",
            "quote_mode": mode,
        }
        status, parsed = delimited_model.read_file(
            {**dialect, "skip_lines": 1, "body": body}
        )
        expected_records += [
            (name, record_no, fields) for record_no, (fields, _) in enumerate(parsed, 1)
        ]
        expected_errors += [(name, len(parsed) + 1)] * (status == "cut_off")

    with setting(spark, SMALL_PARTITION_CONF):
        input_dir = write_input_files(
            tmp_path, **{n: body.encode(encoding) for n, body in bodies.items()}
        )
        dialect = Dialect(
            strict_quotes=mode == "strict", keep_leading_space=mode == "keep_space"
        )
        files_df = delimited.read_files(
            spark, input_dir, dialect, 1, whole_file_bytes, encoding
        )
    assert (files_df.count() > 2 * len(bodies)) == (whole_file_bytes == 100)
    assert_same_rows(
        file_records(files_df).select(file_name_column(), "record_no", "fields"),
        expected_records,
    )
    truncated_df = file_records(files_df, with_faults=True).filter("status IS NOT NULL")
    assert_same_rows(
        truncated_df.select(file_name_column(), "record_no"), expected_errors
    )
    headers_df = file_records(files_df, read_header=lambda fields: fields).select(
        file_name_column(), "header"
    )
    header_by_file = {
        name: fields for name, record_no, fields in expected_records if record_no == 1
    }
    assert_same_rows(
        headers_df,
        [
            (name, header_by_file[name])
            for name, record_no, _ in expected_records
            if record_no > 1
        ],
    )


def test_rows_schemas_errors_and_audits_match_across_split_thresholds(
    spark, tmp_path, output
):
    preamble = 'a 12" line of the preamble\r\n' * 50
    body = (
        preamble
        + "name,num\n"
        + "".join(f'"a\nb",{n}\n' for n in range(200))
        + "ragged\n"
    )
    input_dir = write_input_files(
        tmp_path,
        sound=body,
        with_mark="\ufeff" + body,
        cut_off=body + '"open',
        only_preamble=preamble,
        empty="",
        invalid=body.encode() + b"\xff",
        _hidden=body,
        _SUCCESS="",
    )
    results = []
    for threshold in (10**6, 2000, 0):
        with setting(spark, SMALL_PARTITION_CONF):
            files_df = delimited.read_files(
                spark, input_dir, skip_lines=50, whole_file_bytes=threshold
            )
        records_df = handling.read_records(files_df, output)
        tables = records_df, output.read_table("faults"), handling.audit_files(files_df)
        results.append([table.toArrow() for table in tables])
    for tables in results[1:]:
        for table, expected in zip(tables, results[0]):
            assert table.schema.types == expected.schema.types
            assert_same_rows(table, expected)

    audit = {row["path"].rpartition("/")[2]: row for row in results[0][2].to_pylist()}
    assert {name: (row["status"], row["n_records"]) for name, row in audit.items()} == {
        "sound": ("ok", 202),
        "with_mark": ("ok", 202),
        "cut_off": ("cut_off", 202),
        "only_preamble": ("empty", 0),
        "empty": ("empty", 0),
        "invalid": ("undecodable", 0),
        "_hidden": ("hidden", 0),
    }
    assert (audit["sound"]["n_ragged"], audit["sound"]["n_multiline"]) == (1, 200)
    assert audit["sound"]["copy_of"] or audit["with_mark"]["copy_of"]
    assert sorted(results[0][1]["status"].to_pylist()) == [
        "cut_off",
        "hidden",
        "undecodable",
    ]


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0], ids=["whole", "in_parts"])
@pytest.mark.parametrize(
    "encoding, data",
    [
        ("UTF-8", b"\xef\xbb\xbfname,num\n\xe2\x82\xac,1"),
        ("windows-1252", b"name,num\r\x80,1\r"),
        ("UTF-16LE", b"\xff\xfen\0a\0m\0e\0,\0n\0u\0m\0\n\0\xac\x20,\x001\0\n\0"),
    ],
)
def test_bom_does_not_corrupt_first_column_in_any_encoding(
    spark, tmp_path, output, encoding, data, whole_file_bytes
):
    input_dir = write_input_files(tmp_path, orders=data)
    files_df = delimited.read_files(
        spark, input_dir, Dialect(), 0, whole_file_bytes, encoding
    )
    assert_same_rows(
        imports.import_orders(files_df, output).select("name", "num"), [("€", 1)]
    )
    csv_df = delimited.read_csv(
        spark, input_dir, "a string, b int", header=True, encoding=encoding
    )
    assert_same_rows(csv_df, [("€", 1)])


def test_lines_are_numbered_in_file_order_across_blocks(spark, tmp_path):
    lines = [f"line {n}" if n % 9 else "" for n in range(1, 400)]
    with setting(spark, SMALL_PARTITION_CONF):
        lines_df = delimited.read_lines(
            spark, write_input_files(tmp_path, links="\n".join(lines))
        )
    assert_same_rows(lines_df, enumerate(lines, 1))


def test_read_csv_applies_declared_schema(spark, tmp_path):
    input_dir = write_input_files(
        tmp_path, parts="label\tstock\r\n'a\tb\\''\t1\r\n\t2\r\n\t\r\nc\t"
    )
    df = delimited.read_csv(
        spark, input_dir, "label string, stock int", Dialect("\t", "'"), True
    )
    assert_same_rows(df, [("a\tb'", 1), ("", 2), ("c", None)])
    assert (
        file_records(delimited.read_files(spark, input_dir, Dialect("\t", "'"))).count()
        == 5
    )


def test_read_csv_fails_on_malformed_record(spark, tmp_path):
    df = delimited.read_csv(
        spark, write_input_files(tmp_path, parts="nut,many"), "a string, b int"
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        df.collect()


def test_carriage_return_in_first_field_is_not_detected_as_line_separator(
    spark, tmp_path
):
    input_dir = write_input_files(tmp_path, notes='"a\rb"\n"c\r\nd"\n')
    df = delimited.read_csv(
        spark, input_dir, "note string", Dialect(escape=None), multiline=True
    )
    assert_same_rows(df, [("a\nb",), ("c\nd",)])


@settings(deadline=None, max_examples=300)
@given(
    st.text("a\r\n\u0a00\u0d0a\u0100😊", max_size=60),
    st.sampled_from(["utf-8", "utf-16le", "utf-16be", "utf-32le", "gb18030"]),
    st.integers(1, 9),
    st.integers(1, 3),
)
def test_line_is_assigned_to_byte_range_containing_its_start(
    tmp_path_factory, text, encoding, n_code_units, stride
):
    charset = Charset.named(encoding)
    file = tmp_path_factory.getbasetemp() / "lines"
    lines = [
        line.encode(encoding)
        for line in re.findall(r"[^\r\n]*(?:\r\n?|\n)|[^\r\n]+", text)
    ]
    line_offsets = [len(b"".join(lines[:n])) for n in range(len(lines))]
    size = n_code_units * charset.unit_bytes
    file.write_bytes(b"".join(lines))
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(byte_ranges, "LOOK_AHEAD_BYTES", 9)
        with byte_ranges.LineCursor(f"file:{file}", charset) as cursor:
            for start in range(0, file.stat().st_size, size * stride):
                expected = {
                    pos: line
                    for pos, line in zip(line_offsets, lines)
                    if start <= pos < start + size
                }
                offset, data = cursor.lines_starting_in(start, start + size)
                assert (offset, data) == (
                    min(expected, default=offset),
                    b"".join(expected.values()),
                )


@pytest.mark.parametrize(
    "encoding, name",
    [
        ("UTF-8", "\ufeff\ufeff名"),
        ("UTF-16LE", "\ufeffਅĊ"),
        ("UTF-16BE", "Ċਅ"),
        ("ISO-8859-1", "ï»¿name"),
        ("windows-1252", "ï»¿€"),
        ("GB18030", "\ufeff名😊"),
    ],
)
def test_plain_and_compressed_files_match_across_split_thresholds(
    spark, tmp_path, encoding, name
):
    rows = [
        [name.removeprefix("\ufeff"), "num"],
        *(["a\nb", str(n)] for n in range(90)),
    ]
    body = f"{name},num" + "".join(f'\r\n"a\rb",{n}' for n in range(90))
    contents = {
        f"{index}.{extension}": compress((body + line_end).encode(encoding))
        for extension, compress in COMPRESSORS.items()
        for index, line_end in enumerate(["", "\n", "\r\n"])
    }
    expected = [
        (file, record_no, row)
        for file in contents
        for record_no, row in enumerate(rows, 1)
    ]
    # These files are deliberately corrupt.
    corrupt_files = {
        "cut.gz": contents["0.gz"][:-30],
        "plain.bz2": b"plain",
        "plain.zst": b"plain text",
    }
    expected += [(file, None, None) for file in corrupt_files]
    input_dir = write_input_files(
        tmp_path, **contents, **corrupt_files, **{"empty.gz": gzip.compress(b"")}
    )
    for threshold in (10**6, 0):
        with setting(
            spark, {**SMALL_PARTITION_CONF, "spark.sql.files.maxPartitionBytes": 701}
        ):
            files_df = delimited.read_files(
                spark, input_dir, Dialect(), 0, threshold, encoding
            )
        records_df = file_records(files_df, with_faults=True).select(
            file_name_column(), "record_no", "fields"
        )
        assert_same_rows(records_df, expected)


def test_large_file_is_split_across_tasks_without_shuffling_text(
    spark, tmp_path, output, stored_plans
):
    input_dir = write_input_files(
        tmp_path, large="".join(f'{n},"a\nb"\n' for n in range(800))
    )
    with setting(spark, SMALL_PARTITION_CONF):
        files_df = delimited.read_files(spark, input_dir, whole_file_bytes=0)
    assert get_max_partition_fraction(file_records(files_df)) < 0.2
    for result_df in (file_records(files_df), handling.convert_files(files_df, output)):
        plan_above_reader, _ = get_executed_plan(result_df).split("MapInArrow")
        assert "Exchange" not in plan_above_reader
    _, first_pass_plan, _ = stored_plans
    shuffle_input = re.search(
        r"Exchange hashpartitioning\(file_id#\d+L, \d+\).*\n(.*)", first_pass_plan
    )[1]
    assert not re.search(r"[\[ ](body|lines)#\d+[,\]]", shuffle_input)


@pytest.mark.parametrize("can_write_scratch", [True, False])
def test_large_compressed_file_is_parsed_in_parallel_if_scratch_is_writable(
    spark, tmp_path, monkeypatch, can_write_scratch
):
    body = "\ufeffpreamble\r\n" + "".join(f'{n},"a\nb"\r\n' for n in range(800))
    large, small = (
        gzip.compress(text.encode("utf-16le")) for text in (body, "preamble\nc")
    )
    # The last file is deliberately truncated.
    input_dir = write_input_files(
        tmp_path, **{"large.gz": large, "small.gz": small, "cut.gz": large[:-30]}
    )
    if not can_write_scratch:
        monkeypatch.setattr(file_parts, "can_open", lambda *_: False)
    with setting(
        spark, {**SMALL_PARTITION_CONF, "spark.sql.files.maxPartitionBytes": 1501}
    ):
        files_df = delimited.read_files(spark, input_dir, Dialect(), 1, 100, "UTF-16LE")

    expected = [("large.gz", n + 1, [str(n), "a\nb"], None) for n in range(800)]
    expected += [("small.gz", 1, ["c"], None), ("cut.gz", None, None, "undecodable")]
    records_df = file_records(files_df, with_faults=True)
    assert_same_rows(
        records_df.select(file_name_column(), "record_no", "fields", "status"), expected
    )
    assert (get_max_partition_fraction(records_df) < 0.3) == can_write_scratch


def test_compressed_files_are_not_staged_when_parallelism_is_sufficient(
    spark, tmp_path, monkeypatch
):
    n_files = 2 * spark.sparkContext.defaultParallelism
    input_dir = write_input_files(
        tmp_path, **{f"{n}.gz": gzip.compress(b"a\nb\n") for n in range(n_files)}
    )
    monkeypatch.setattr(
        file_parts, "scratch_folder", lambda _: pytest.fail("a file was copied")
    )
    with setting(spark, SMALL_PARTITION_CONF):
        files_df = delimited.read_files(spark, input_dir, whole_file_bytes=0)
    assert file_records(files_df).count() == 2 * n_files


def test_glob_pattern_uses_distributed_file_listing(spark, tmp_path):
    names = [
        "2011/a 50%.csv",
        "2011/b.txt",
        "2012/a[1].csv",
        "2012/x/c.csv",
        "2013/d.csv",
        "2019",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)

    def read_bodies(pattern):
        files_df = delimited.read_files(spark, f"{tmp_path}/{pattern}")
        return sorted(row.body for row in files_df.collect())

    assert read_bodies("201{1,2,9}/*.csv") == [names[0], names[2]]
    assert read_bodies("201[2-9]") == [names[2], *names[4:]]
    assert read_bodies("2012/a[1].csv") == [names[2]]
    assert read_bodies("*.none") == []
    assert "a 50%" not in get_executed_plan(
        byte_ranges.list_files(spark, f"{tmp_path}/2011")
    )
    with pytest.raises(FileNotFoundError):
        read_bodies("2010/*")


def test_spark_only_filesystem_returns_same_records_as_local(spark, tmp_path):
    bodies = {
        "plain": "ï»¿a,€".encode("cp1252"),
        "packed.gz": gzip.compress(b"b"),
        "bad": b"\x81",
    }
    input_dir = write_input_files(tmp_path, **bodies)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./in", tmp_path.as_uri()
    )
    for path in (input_dir, "viewfs://store/in/delivered"):
        records_df = file_records(
            delimited.read_files(spark, path, encoding="cp1252"), None, True
        )
        expected = [("plain", ["ï»¿a", "€"], None), ("packed.gz", ["b"], None)]
        expected += [("bad", None, "undecodable")]
        assert_same_rows(
            records_df.select(file_name_column(), "fields", "status"), expected
        )
