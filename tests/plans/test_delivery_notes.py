from pathlib import Path

from marketmill.functions.delimited import OutputDialect
from marketmill.plans.files.delivery import compute_control_totals
from marketmill.sources.export import export_table
from tests.support.frames import assert_same_rows, create_df


def test_control_totals_detect_corruption_per_partition(spark, output):
    corruptions = {
        "none": lambda data: data,
        "changed": lambda data: data.replace(b"twice", b"twine"),
        "cut_off": lambda data: data[:-3],
        "emptied": lambda data: b"",
        "other_header": lambda data: data.replace(b"text", b"note"),
    }
    texts = ["é€ж\r\n", None, "twice", "twice"]
    df = create_df(
        spark,
        "text string, damage string",
        [(text, name) for name in corruptions for text in texts],
    )
    options = {"dialect": OutputDialect(encoding="ISO-8859-1"), "folder_by": ["damage"]}
    exported = export_table(df.coalesce(1), output, "export", **options)
    # Deliberately corrupt the exported files.
    for name, corrupt in corruptions.items():
        (part_file,) = Path(output.path_of("export")).glob(f"damage={name}/part-*")
        part_file.write_bytes(corrupt(part_file.read_bytes()))

    expected = [
        ("none", 1, 4, 4, 2, True),
        ("changed", 1, 4, 4, 2, False),
        ("cut_off", 1, 4, 3, 2, False),
        ("emptied", 0, 4, 0, 2, False),
        ("other_header", 1, 4, 4, 2, False),
    ]
    assert_same_rows(
        compute_control_totals(exported, output.path_of("export"), **options), expected
    )


def test_control_totals_detect_unescaped_delimiter(spark, output):
    df = create_df(spark, "a string, b string", [("x,y", "z")]).coalesce(1)
    options = {"dialect": OutputDialect(quote=None, escape=None), "header": False}
    exported = export_table(df, output, "export", **options)
    control_totals = compute_control_totals(
        exported, output.path_of("export"), **options
    )
    assert_same_rows(control_totals, [(1, 1, 1, 0, False)])
