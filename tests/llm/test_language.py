import zlib

import pytest
import zstandard

from marketmill.llm import queries
from marketmill.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import read_input_rows

SYLLABLES = {"aa": "ba ke li mo nu", "bb": "sch ung ät ör pf", "cc": "да не ко ты"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    rows += [(None, None, "dd"), (1, "123", "ee"), (2, "no language", None), *rows[:3]]
    return fit_language_model(with_conflicting_columns(documents(spark, rows)))


def reference_compressed_size(text, dict_content):
    """Return the size of a text compressed with zstandard in 1 KiB frames, excluding magic bytes."""
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        5, dict_size=len(dict_content), min_match=4, write_content_size=False
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    data = b"".join(b" " + word.encode() for word in text.lower().split())
    frames = [
        compress(data[offset : offset + 1024] + bytes(32))
        for offset in range(0, len(data), 1024)
    ]
    return sum(len(frame.removeprefix(zstandard.FRAME_HEADER)) for frame in frames)


def test_fit_skips_languages_without_alphabetic_text(model):
    assert model.dictionaries.keys() == SYLLABLES.keys()


def test_predicts_language_with_smallest_compressed_size(spark, model):
    texts = [
        generate_text(99, size, syllables)
        for syllables in SYLLABLES.values()
        for size in (4, 3000)
    ]
    predictions = collect_by_id(identify_languages(documents(spark, texts), model))
    assert [
        predictions[index]["language"] for index in range(6)
    ] == "aa aa bb bb cc cc".split()
    for index, text in enumerate(texts):
        sizes = {
            lang: reference_compressed_size(text, content)
            for lang, content in model.dictionaries.items()
        }
        smallest, second_smallest, _ = sorted(sizes.values())
        assert sizes[predictions[index]["language"]] == smallest
        assert predictions[index]["language_margin"] == pytest.approx(
            1 - smallest / second_smallest
        )


def test_prediction_uses_full_text_not_just_prefix(model):
    text = generate_text(1, 2000, SYLLABLES["aa"]) + generate_text(
        2, 60_000, SYLLABLES["bb"]
    )
    assert model.best_guess(text)[0] == "bb"


def test_rejects_low_margin_and_breaks_ties_alphabetically(spark, model):
    (row,) = identify_languages(documents(spark, ["xq jw"]), model).collect()
    assert (row.language, row.best_language, row.language_score) == ("und", "aa", 0)


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [None, "", " 12 ?!", (None, "4"), (None, "4")])
    )
    result_df = identify_languages(docs_df, model).select(
        "best_language", "language_score", "old"
    )
    assert [tuple(row) for row in result_df.collect()] == [("und", 0, "theirs")] * 5


def test_empty_input_produces_empty_model(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert empty_model == LanguageModel({})
    assert (
        identify_languages(documents(spark, ["words"]), empty_model).first().language
        == "und"
    )
    assert identify_languages(documents(spark, []), empty_model).isEmpty()


def test_sample_budget_is_shared_across_many_languages(spark):
    scripts = {
        f"l{n}": " ".join(chr(0x4E00 + 5 * n + k) for k in range(5)) for n in range(300)
    }
    rows = [
        (n, generate_text(n, 400, scripts[lang]), lang)
        for n, lang in enumerate(scripts)
    ]
    model = fit_language_model(documents(spark, rows), max_sample_chars=90_000)
    assert (
        sum(len(content.decode()) - 2 for content in model.dictionaries.values())
        <= 90_000
    )
    assert [
        model.best_guess(generate_text(-1, 30, syllables))[0]
        for syllables in scripts.values()
    ] == [*scripts]


def test_sample_covers_all_parts_of_long_text(spark):
    text = " ".join(
        generate_text(0, 20_000, syllables) for syllables in SYLLABLES.values()
    )
    model = fit_language_model(documents(spark, [text]), max_sample_chars=20_000)
    assert all(
        syllables[:2].encode() in model.dictionaries["xx"]
        for syllables in SYLLABLES.values()
    )


def test_accuracy_on_held_out_documents(spark, data_dir):
    predictions = collect_by_id(queries.language_predictions(spark, data_dir))
    docs = read_input_rows(data_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1]
    assert held_out == [doc for doc in docs if predictions[doc["doc_id"]]["held_out"]]
    n_correct = sum(
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out
    )
    assert n_correct > 0.97 * len(held_out)
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
