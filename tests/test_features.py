"""Tests for reading ARFF files and for exploring, splitting and scaling feature tables."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, lit, xxhash64
from pyspark.sql.types import StructType

from tests.support import by_hand, tables
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples
from threadlens.features import distributions
from threadlens.features.scaling import Scaling
from threadlens.features.splitting import train_test_split
from threadlens.plans import beans
from threadlens.schemas import BEAN_COLUMNS, BEAN_FEATURES, PLOTTED_FEATURES
from threadlens.sources.arff import read_arff

FEATURES = list(BEAN_FEATURES)

# Synthetic test files with deliberately malformed lines.
EDGE_CASE_FILES = {
    "a.arff": [
        "% rows follow @DATA",
        "@RELATION r",
        "  @Attribute 'Area'\tInteger ",
        "@ATTRIBUTE area REAL",
        "@ATTRIBUTE note STRING",
        "@ATTRIBUTE Class {X, 'Y Z','a,b'}",
        "1,2,before the data,X",
        " @data ",
        "1,2.5,free text,X",
        " ? , -3e-2 ,'x,y', 'Y Z' \r",
        "'4.',+.5,,'a,b'",
        "5.5,'?',?,?",
        "  % comment",
        "\t",
        "1,2,x",
        "1,2,x,X,",
        "1.2.3,2,x,X",
        "1,NaN,x,X",
        "1e999,2,x,X",
        "1d,2,x,X",
        ",2,x,X",
        "1,2,x,x",
        "@ATTRIBUTE late REAL",
        "@DATA",
    ],
    "b.arff": [
        "@attribute Perimeter numeric",
        "@attribute Area numeric",
        "@data",
        "7,8",
        "7,8",
    ],
    "no-data.arff": ["@ATTRIBUTE Area REAL", "1"],
    "no-attributes.arff": ["@DATA", "1"],
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    lines = [
        line
        for name, texts in EDGE_CASE_FILES.items()
        for line in tables.make_line_rows(texts, name)
    ]
    random.Random(0).shuffle(lines)
    return tables.write_data_folder(
        tmp_path_factory.mktemp("odd"), bean_arff_lines=lines
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_each_arff_file_is_parsed_with_its_own_header(spark, request, folder, tmp_path):
    folder = request.getfixturevalue(folder)
    valid_rows, invalid_lines = by_hand.parse_arff_rows(
        tables.read_table(folder, "bean_arff_lines"), BEAN_COLUMNS.names
    )
    assert valid_rows and invalid_lines
    assert_same_rows(
        collect_dicts(beans.arff_scan(spark, folder, tmp_path)), valid_rows
    )
    assert_same_rows(
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/arff_quarantine"), "file_name", "line_no"
        ),
        invalid_lines,
    )


def test_arff_scan_joins_headers_above_broadcast_limit(spark, odd_dir, like_a_cluster):
    valid_rows, _ = by_hand.parse_arff_rows(
        tables.read_table(odd_dir, "bean_arff_lines"), BEAN_COLUMNS.names
    )
    assert_same_rows(collect_dicts(beans.arff_scan(spark, odd_dir)), valid_rows)


def test_read_arff_infers_schema_unless_provided(spark, tmp_path):
    header = "@RELATION r\n@ATTRIBUTE a INTEGER\n@ATTRIBUTE 'b c' REAL\n@ATTRIBUTE Class{X,'Y Z'}\n"
    (tmp_path / "r.arff").write_text(header + "\n@DATA\n1,2.5,X\n% mid\n?,3,'Y Z'\n")
    df = read_arff(spark, str(tmp_path / "r.arff")).drop("file_name")
    assert df.dtypes == [
        ("line_no", "bigint"),
        ("a", "double"),
        ("b c", "double"),
        ("Class", "string"),
    ]
    assert_same_rows(collect_tuples(df), [(7, 1.0, 2.5, "X"), (9, None, 3.0, "Y Z")])
    explicit_schema_df = read_arff(spark, str(tmp_path), StructType.fromDDL("a int"))
    assert_same_rows(collect_tuples(explicit_schema_df, "a"), [(1,), (None,)])


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_preparation_standardises_each_split_independently(
    spark, request, folder, tmp_path
):
    folder = request.getfixturevalue(folder)
    key_columns = ["file_name", "line_no"]
    prepared_df = beans.bean_feature_preparation(spark, folder, tmp_path)
    result_pdf = prepared_df.toPandas().set_index(key_columns).sort_index()
    valid_rows, _ = by_hand.parse_arff_rows(
        tables.read_table(folder, "bean_arff_lines"), BEAN_COLUMNS.names
    )
    raw_pdf = pd.DataFrame(valid_rows).set_index(key_columns).sort_index()

    assert result_pdf["Class"].equals(raw_pdf["Class"])
    assert (result_pdf["split"] == "test").sum() == math.ceil(len(raw_pdf) / 5)
    for _, split_pdf in raw_pdf[FEATURES].astype(float).groupby(result_pdf["split"]):
        expected = (split_pdf - split_pdf.mean()) / split_pdf.std(ddof=0).replace(0, 1)
        np.testing.assert_allclose(
            result_pdf.loc[split_pdf.index, FEATURES].astype(float), expected, atol=1e-9
        )

    features_df, labels_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("features", "labels")
    )
    assert "Class" not in features_df.columns and labels_df.columns == [
        *key_columns,
        "Class",
        "split",
    ]
    assert_same_rows(
        collect_dicts(features_df.join(labels_df, [*key_columns, "split"])),
        collect_dicts(prepared_df),
    )


@pytest.mark.parametrize(
    "size, share, tested",
    [(0, 0.2, 0), (1, 0.2, 1), (15, 0.2, 3), (100, 0.07, 7), (9, 0, 0), (9, 1, 9)],
)
def test_split_sizes_are_exact(spark, size, share, tested):
    split_counts = Counter(
        collect_tuples(train_test_split(spark.range(size), ["id"], share), "split")
    )
    assert (split_counts["test",], split_counts["train",]) == (tested, size - tested)


def test_split_depends_only_on_seed_and_keys(spark):
    def get_test_ids(df, **kwargs):
        return set(
            collect_tuples(
                train_test_split(df, ["id"], **kwargs).where("split = 'test'"), "id"
            )
        )

    df = spark.range(30_001)
    lowest_hash_ids = set(
        collect_tuples(df.orderBy(xxhash64(lit(0), "id")).limit(6001))
    )
    assert get_test_ids(df) == lowest_hash_ids
    assert (
        get_test_ids(df.orderBy(desc("id")).repartition(3), max_sorted_rows=0)
        == lowest_hash_ids
    )
    assert len(get_test_ids(df, seed=1) & lowest_hash_ids) < 1500


def test_bean_split_is_not_biased_by_class_or_id(spark, sample_dir):
    split_pdf = (
        beans.bean_train_test_split(spark, sample_dir)
        .toPandas()
        .sort_values("sample_id")
    )
    assert list(split_pdf["Class"]) == list(tables.read_beans(sample_dir)["Class"])
    for subset in [
        split_pdf[: len(split_pdf) // 2],
        *(group for _, group in split_pdf.groupby("Class")),
    ]:
        assert (
            abs((subset["split"] == "test").sum() - len(subset) / 5)
            <= 2 * len(subset) ** 0.5 + 1
        )


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_scaling_is_fitted_on_training_rows_and_can_be_reloaded(
    spark, request, folder, tmp_path
):
    folder = request.getfixturevalue(folder)
    raw_pdf = tables.read_beans(folder)[FEATURES]
    train_pdf = raw_pdf[raw_pdf.index % 5 != 0]
    expected = (raw_pdf - train_pdf.mean()) / train_pdf.std(ddof=0).where(
        train_pdf.nunique() > 1, 1
    )

    result_df = beans.bean_scale_from_train(spark, folder, tmp_path)
    loaded_scaler = Scaling.load(spark, f"{tmp_path}/scaling.parquet")
    for scaled_df in (
        result_df,
        loaded_scaler.apply(spark.read.parquet(f"{folder}/bean_samples.parquet")),
    ):
        np.testing.assert_allclose(
            scaled_df.toPandas().sort_values("sample_id")[FEATURES], expected, atol=1e-9
        )
    assert all(
        (sample_id % 5 == 0) == (split == "test")
        for sample_id, split in collect_tuples(result_df, "sample_id", "split")
    )


def test_scaling_handles_constant_and_all_null_features(spark):
    train_df = spark.createDataFrame(
        [(1, 0.1, None), (2, 0.1, None), (3, 0.1, None)], "a int, b double, c double"
    )
    test_df = spark.createDataFrame([(3, 2.1, 4.0)], train_df.schema)
    scaled_df = Scaling.fit(train_df, ["a", "b", "c"]).apply(test_df)
    assert_same_rows(collect_tuples(scaled_df), [(math.sqrt(1.5), 2.0, None)])


def test_class_labels_include_null(spark):
    df = spark.createDataFrame([("A",), ("A",), ("a",), (None,)], "label string")
    assert_same_rows(
        collect_tuples(distributions.class_labels(df, "label")),
        [("A",), ("a",), (None,)],
    )


def assert_densities_match_reference(result_df, raw_pdf, features):
    curves = {
        key: curve.sort_values("point_no")
        for key, curve in result_df.toPandas().groupby(["Class", "feature"])
    }
    for feature in features:
        non_null_pdf = raw_pdf[["Class", feature]].dropna()
        for label, values in non_null_pdf.groupby("Class")[feature]:
            if values.nunique() > 1:
                bandwidth = values.std() * len(values) ** -0.2
                grid = np.linspace(
                    values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
                )
                kernel_sum = np.exp(
                    -(((grid[:, None] - values.to_numpy()) / bandwidth) ** 2) / 2
                ).sum(axis=1)
                expected = kernel_sum / (
                    bandwidth * math.sqrt(2 * math.pi) * len(non_null_pdf)
                )
                curve = curves.pop((label, feature))
                assert list(curve["point_no"]) == list(range(1, 201))
                np.testing.assert_allclose(
                    curve["grid_value"], grid, rtol=1e-9, atol=1e-9
                )
                np.testing.assert_allclose(
                    curve["density"], expected, atol=0.001 * expected.max()
                )
    assert not curves


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_density_curves_match_exact_kde(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_densities_match_reference(
        beans.bean_feature_density(spark, folder),
        tables.read_beans(folder),
        PLOTTED_FEATURES,
    )


def test_density_is_accurate_with_extreme_outlier(spark):
    raw_pdf = pd.DataFrame(
        {"Class": "A", "size": [*np.random.default_rng(0).normal(size=50_000), 1e5]}
    )
    assert_densities_match_reference(
        distributions.densities(spark.createDataFrame(raw_pdf), "Class", ["size"]),
        raw_pdf,
        ["size"],
    )
