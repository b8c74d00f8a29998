import math
from dataclasses import astuple
from functools import reduce

import numpy as np
import pytest

from marketmill.llm import queries
from marketmill.llm.whitening import (
    Factorisation,
    factorise,
    fit_whitening,
    identity_error,
    solve_triangular,
    whiten,
)
from tests.llm.corpus import collect_by_id, with_conflicting_columns
from tests.support.frames import get_executed_plan, create_df, read_input_rows


def embeddings(spark, vectors, element_type="double"):
    vector_list = vectors.tolist() if isinstance(vectors, np.ndarray) else vectors
    return create_df(
        spark,
        f"vec_id long, embedding array<{element_type}>",
        list(enumerate(vector_list)),
    )


def make_matrix_with_stddevs(stddevs, n_rows=400):
    """Return a centred matrix with exactly the given standard deviations along random axes."""
    rng = np.random.default_rng(len(stddevs))
    noise = rng.normal(size=(n_rows, len(stddevs)))
    scores = np.linalg.qr(noise - noise.mean(0))[0]
    axes = np.linalg.qr(noise.T @ noise)[0]
    return scores * stddevs * math.sqrt(n_rows) @ axes


def assert_report_matches_numpy(report_df, ids, matrix):
    """Check the report against NumPy. ``matrix`` holds the valid vectors in sorted ``ids`` order."""
    centred, n = matrix - matrix.mean(0), len(matrix)
    eigenpairs = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = (np.flip(part, -1)[..., :32] for part in eigenpairs)
    table = report_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(n, -1) for name in table.column_names
    }
    expected = centred @ axes / np.sqrt(variances)
    signs = np.sign(np.sum(actual["whitened"] * expected, axis=0))
    np.testing.assert_allclose(actual["whitened"] * signs, expected, atol=1e-8)
    np.testing.assert_allclose(
        actual["explained"][-1], variances / centred.var(0).sum(), rtol=1e-10
    )
    assert actual["vec_id"][:, 0].tolist() == ids and (actual["n"] == n).all()
    assert (actual["component"] == np.arange(1, len(variances) + 1)).all()
    assert actual["identity_error"].max() < 1e-10
    deviations = np.sum((n * matrix - matrix.sum(0)) ** 2, axis=1)
    is_exact = np.issubdtype(matrix.dtype, np.integer)
    np.testing.assert_allclose(
        actual["deviation"][:, 0], deviations, rtol=0 if is_exact else 1e-9
    )


def test_solve_triangular_inverts_matrix_product():
    rng = np.random.default_rng(0)
    upper = np.triu(rng.normal(size=(7, 7))) + 3 * np.eye(7)
    matrix = rng.normal(size=(20, 7))
    np.testing.assert_allclose(
        solve_triangular(matrix @ upper, upper), matrix, atol=1e-12
    )


@pytest.mark.parametrize("scale", [1.0, 1e200, 1e-200])
def test_whitens_data_with_ill_conditioned_covariance(spark, scale):
    stddevs = np.logspace(0, -11, 12)
    df = embeddings(spark, make_matrix_with_stddevs(stddevs) * scale).repartition(3)
    model = fit_whitening(df)
    np.testing.assert_allclose(model.deviations / scale, stddevs, rtol=1e-4)
    assert identity_error(whiten(df, model), model) < 1e-4


@pytest.mark.parametrize(
    "vectors, n_components",
    [
        ([], 0),
        ([None, []], 0),
        ([[0.1, 2.0]] * 3, 0),
        ([[0.1, 2.0, 5.0], [0.1, 3.0, 1.0]], 1),
        (
            [[1e6 + x, 1e6 + y, 1e6 + x - y, 7.0] for x in range(3) for y in (0, 1, 5)],
            2,
        ),
    ],
)
def test_drops_zero_variance_components(spark, vectors, n_components):
    df = embeddings(spark, vectors)
    model = fit_whitening(df)
    assert len(model.components) == n_components
    assert identity_error(whiten(df, model), model) < 1e-9
    assert len(whiten(df, model).collect()) == len(vectors)


def test_returns_null_for_invalid_vectors_and_preserves_extra_columns(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [0.5] * 100_000,
    ]
    valid_vectors = [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]] * 2
    df = with_conflicting_columns(embeddings(spark, invalid_vectors + valid_vectors))
    df = df.withColumns(dict.fromkeys(["width", "entry", "whitened"], df["old"]))
    model = fit_whitening(df)
    actual = list(collect_by_id(whiten(df, model), "vec_id").values())
    assert model.n_rows == len(valid_vectors)
    assert [row["whitened"] for row in actual[: len(invalid_vectors)]] == [None] * len(
        invalid_vectors
    )
    norms = [math.hypot(*row["whitened"]) for row in actual[len(invalid_vectors) :]]
    assert norms == pytest.approx([math.sqrt(2)] * len(valid_vectors))
    assert {row[name] for row in actual for name in ("width", "count", "new")} == {
        "theirs"
    }


def test_identity_error_detects_drift(spark):
    matrix = make_matrix_with_stddevs([3.0, 1.0])
    model = fit_whitening(embeddings(spark, matrix), n_components=1)
    drifted_df = whiten(embeddings(spark, 2 * matrix + 5), model)
    assert identity_error(drifted_df, model) == pytest.approx(3)


def test_merged_batch_factorisations_whiten_low_variance_components(spark):
    stddevs = np.logspace(0, -10, 6) * 1e-200
    matrix = make_matrix_with_stddevs(stddevs)
    batches = np.split(matrix[matrix[:, 0].argsort()], [0, 1, 4])
    merged = reduce(
        Factorisation.merged, (factorise(embeddings(spark, batch)) for batch in batches)
    )
    model = merged.whitening()
    assert model.n_rows == len(matrix)
    np.testing.assert_allclose(model.deviations, stddevs, rtol=1e-4)
    assert identity_error(whiten(embeddings(spark, matrix), model), model) < 1e-4


def test_constant_batches_have_only_between_batch_variance(spark):
    batches = [[1.0, 2.0]] * 3, [[5.0, 2.0]], [[1.0]], []
    left, right, lower_dim, empty = (
        factorise(embeddings(spark, batch)) for batch in batches
    )
    assert len(left.merged(left).merged(empty).whitening().components) == 0
    model = left.merged(right).whitening()
    assert (model.mean.tolist(), model.components.tolist()) == ([2, 2], [[1, 0]])
    assert model.deviations == pytest.approx([math.sqrt(3)])
    with pytest.raises(ValueError, match="2 and 1 entries"):
        left.merged(lower_dim)


@pytest.mark.parametrize("vectors", [[], [[0.1, 2.0], [0.3, -1.0], [7.0, 1e-9]]])
def test_factorisation_save_load_round_trip_is_exact(spark, tmp_path, vectors):
    factorisation = factorise(embeddings(spark, vectors))
    path = str(tmp_path / "fit")
    factorisation.save(spark, path)
    np.testing.assert_equal(
        astuple(Factorisation.load(spark, path)), astuple(factorisation)
    )


def test_report_handles_integer_vectors_with_large_offset_and_duplicates(spark):
    matrix = np.random.default_rng(1).integers(-30, 30, (300, 40)) + 1_000_000
    matrix[:100] = matrix[0]
    report_df = queries.build_whitening_report(
        embeddings(spark, [*matrix.tolist(), None, [1]], "long")
    )
    assert dict(report_df.dtypes)["deviation"] == "bigint"
    assert_report_matches_numpy(report_df, list(range(300)), matrix)


def test_query_matches_numpy_without_shuffle(spark, data_dir):
    rows = sorted(
        read_input_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    ids = [row["vec_id"] for row in rows]
    matrix = np.array([row["embedding"] for row in rows])
    report_df = queries.whitened_embeddings(spark, data_dir)
    assert_report_matches_numpy(report_df, ids, matrix)
    assert "Exchange" not in get_executed_plan(report_df)
