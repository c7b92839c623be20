"""Tests for importing and exporting key-value store dumps and MLlib models. All inputs, valid or not, are synthetic."""

import json
import math
import random
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.mllib.classification import LogisticRegressionModel

from flowcast.inputs import Inputs
from flowcast.operators.scoring import score
from flowcast.plans.cell_store import export_day_hashes
from flowcast.plans.migration import (
    EXPORTED_MODELS,
    export_model_folders,
    import_day_hashes,
    import_model_folders,
)
from flowcast.sources.mllib_folders import MODEL_CLASS
from flowcast.sources.tables import CELL_WRITES, MODEL_REGISTRY, SAVED_MODELS
from tests import brute_force
from tests.comparison import (
    assert_same_rows,
    list_data_files,
    records,
    to_sorted_tuples,
)
from tests.made_up import at

pytestmark = pytest.mark.side_by_side


def test_day_hash_round_trip_preserves_cells(spark, awkward_dir, output_dir):
    export_day_hashes(spark, awkward_dir, output_dir)
    import_day_hashes(spark, output_dir, output_dir)
    assert_same_rows(
        Inputs(spark, output_dir).cells(), Inputs(spark, awkward_dir).cells()
    )


def _members(document):
    try:
        parsed = json.loads(document or "", parse_int=str, parse_float=str)
    except ValueError:
        return {}
    return parsed if isinstance(parsed, dict) else {}


def _parse_timestamp(digits):
    try:
        parsed = datetime(
            int(digits[:4]), *(int(digits[n : n + 2]) for n in range(4, len(digits), 2))
        )
    except ValueError:
        return None
    return parsed if 1970 <= parsed.year <= 2099 else None


def _to_dense_vector(vector_type, size, indices, values):
    if vector_type != 0:
        return values if vector_type == 1 else None
    if None in (size, indices, values) or len(indices) != len(values):
        return None
    entries = dict(zip(indices, values))
    return (
        [entries.get(n, 0.0) for n in range(size)]
        if indices == [n for n in range(size) if n in entries]
        else None
    )


def test_import_day_hashes_matches_python_reference(spark, sample_dir):
    expected = set()
    for dump in brute_force.view("day_hashes", sample_dir):
        for field, value in _members(dump["document"]).items():
            entry = "|".join(map(str, (field, value, dump["hash_key"])))
            match = re.fullmatch(
                r"(\d{4})\|([+-]?\d+)_([+-]?\d+)\|(\d{8})_.+",
                entry,
                re.ASCII | re.DOTALL,
            )
            if (
                match
                and _parse_timestamp(match[4] + match[1])
                and -(2**31) <= int(match[2]) < 2**31
                and 0 < int(match[3]) < 2**31
            ):
                expected.add(
                    (dump["dump_id"], dump["hash_key"], field, value, dump["dumped_at"])
                )
    assert to_sorted_tuples(
        import_day_hashes(spark, sample_dir).drop("write_id")
    ) == sorted(expected)


def test_import_model_folders_matches_python_reference(spark, sample_dir):
    expected = []
    for folder, rows in brute_force.group_rows(
        brute_force.view("model_files", sample_dir), "folder"
    ).items():
        deduped_rows = {row["record_id"]: row for row in rows}.values()
        metadata_lines = [
            row["line"]
            for row in deduped_rows
            if row["file_name"][:14] == "metadata/part-" and row["line"] is not None
        ]
        data_rows = [
            row
            for row in deduped_rows
            if row["file_name"][:10] == "data/part-" and row["weights"] is not None
        ]
        name_match = re.fullmatch(
            r"(.+)_(\d{14})", folder.rpartition("/")[2], re.ASCII | re.DOTALL
        )
        if not (
            name_match
            and _parse_timestamp(name_match[2])
            and len(metadata_lines) == len(data_rows) == 1
            and data_rows[0]["intercept"] == 0
        ):
            continue
        metadata = _members(metadata_lines[0])
        weights = _to_dense_vector(*data_rows[0]["weights"].values())
        shape_match = re.fullmatch(
            r"(\d+) (\d+)",
            f"{metadata.get('numFeatures')} {metadata.get('numClasses')}",
        )
        is_supported = shape_match and (
            metadata.get("class"),
            metadata.get("version"),
        ) == (MODEL_CLASS, "1.0")
        is_finite = weights and None not in weights and all(map(math.isfinite, weights))
        if (
            is_supported
            and is_finite
            and len(weights) == int(shape_match[1]) * (int(shape_match[2]) - 1)
        ):
            expected.append(
                (folder, name_match[1], _parse_timestamp(name_match[2]), weights)
            )
    imported_df = import_model_folders(spark, sample_dir).filter("status = 'imported'")
    assert to_sorted_tuples(
        imported_df.select("model_path", "target_id", "saved_at", "weights")
    ) == sorted(expected)


def test_invalid_dump_entries_are_quarantined_once_without_failing_import(
    spark, folder_with, output_dir
):
    document = '{ "1731" : "0212_+4", "1732":"5_1", "17\\u00332":"5_0", "2400":"5_1", "1733":null, "1734":"9_1" }'
    dumps = [
        ("20240510_1", document),
        ("model", "{}"),
        (None, document),
        ("20240510_2", "{"),
        ("20240510_3", "{}"),
    ]
    data_dir = folder_with(
        day_hashes=[(n, *dump, at("12 00:00")) for n, dump in enumerate(dumps)] * 2
    )
    for _ in range(2):
        writes_df = import_day_hashes(spark, data_dir, output_dir)
        assert to_sorted_tuples(writes_df["dump_id", "cell_field", "cell_value"]) == [
            (0, "1731", "0212_+4"),
            (0, "1734", "9_1"),
        ]
        assert_same_rows(CELL_WRITES.read(spark, output_dir), writes_df.drop("dump_id"))
        assert to_sorted_tuples(
            spark.read.parquet(f"{output_dir}/rejected_hashes")[
                "dump_id", "cell_field", "reason"
            ]
        ) == [
            (0, "1732", "bad_value"),
            (0, "1733", "bad_value"),
            (0, "2400", "bad_time"),
            (1, None, "other_hash"),
            (2, None, "other_hash"),
            (3, None, "unreadable"),
        ]


def test_write_ids_increase_with_dump_ids_across_bigint_range(
    shuffling_spark, folder_with
):
    dump_ids = [-(2**63), -(2**60), -(2**52), -1, 0, 2**52, 2**52 + 1, 2**63 - 1]
    dumps = [
        (n, "20240510_0001", '{"0000":"5_1","2359":"5_1"}', at("12 00:00"))
        for n in dump_ids
    ]
    writes = to_sorted_tuples(
        import_day_hashes(shuffling_spark, folder_with(day_hashes=dumps))[
            "dump_id", "write_id"
        ]
    )
    assert [row[1] for row in writes] == sorted({row[1] for row in writes}) and len(
        writes
    ) == 2 * len(dump_ids)


def test_model_import_assigns_first_matching_status(spark, folder_with, output_dir):
    def make_files(
        vector=(1, None, None, [1.0, 2.0, 3.0, 4.0]), intercept=0.0, **overrides
    ):
        metadata_line = json.dumps(
            {
                "class": MODEL_CLASS,
                "version": "1.0",
                "numFeatures": 2,
                "numClasses": "3",
            }
            | overrides
        )
        return [
            ("metadata/part-00000", metadata_line, None, None, None),
            ("data/part-0.parquet", None, vector, intercept, 0.5),
        ]

    cases = [
        ("imported", make_files() + [("data/_SUCCESS", None, None, None, None)]),
        ("imported", make_files((0, 4, [1, 2], [5.0, 6.0]))),
        ("imported", make_files((0, 4, [], []))),
        ("incomplete", make_files()[:1]),
        ("incomplete", make_files() + make_files()[1:]),
        ("unsupported", make_files(version="2.0")),
        ("unsupported", make_files(numClasses=1)),
        ("unsupported", make_files(intercept=None)),
        ("bad_weights", make_files(numFeatures=2**31 - 1)),
        ("bad_weights", make_files((1, None, None, [1.0, 2.0, 3.0, float("nan")]))),
        *[
            ("bad_weights", make_files((0, 4, indices, [5.0, 6.0])))
            for indices in ([2, 2], [0, 4], [0, None], [0], None)
        ],
    ]
    folders = {f"old/{n:02d}/a_b_20240506080007": case for n, case in enumerate(cases)}
    folders |= {
        name: ("bad_name", make_files())
        for name in ("old/_20240506080000", "a_20240230080000", "a_20240506080060")
    }
    rows = [(folder, *file) for folder, (_, files) in folders.items() for file in files]
    data_dir = folder_with(model_files=[(n, *row) for n, row in enumerate(rows)] * 2)
    for _ in range(2):
        result_df = import_model_folders(spark, data_dir, output_dir)
        assert dict(to_sorted_tuples(result_df["model_path", "status"])) == {
            name: case[0] for name, case in folders.items()
        }
        assert [
            row[1:]
            for row in to_sorted_tuples(
                result_df.dropna()["model_path", "target_id", "weights", "latest"]
            )
        ] == [
            ("a_b", [1, 2, 3, 4], False),
            ("a_b", [0, 5, 6, 0], False),
            ("a_b", [0, 0, 0, 0], True),
        ]
        assert [
            row[2] for row in to_sorted_tuples(MODEL_REGISTRY.read(spark, output_dir))
        ] == list(folders)[:3]
        assert SAVED_MODELS.read(spark, output_dir).count() == 3


def test_imported_models_are_registered_and_match_mllib_predictions(spark, output_dir):
    rng = random.Random(6)
    names = ["0005_20240515193007", "0005_20240514080000", "a b_+c_20240513000000"]
    models = {
        name: LogisticRegressionModel(
            [rng.gauss(0, 0.1) for _ in range(150)], 0.0, 15, 11
        )
        for name in names
    }
    for name, model in models.items():
        # Save to a temporary path and rename, because MLlib would escape the space in the name.
        model.save(spark.sparkContext, f"{output_dir}/models/new")
        Path(output_dir, "models", "new").rename(Path(output_dir, "models", name))

    assert (
        import_model_folders(
            spark, output_dir, output_dir, source_dir=f"{output_dir}/models"
        ).count()
        == 3
    )
    current_models_df = Inputs(spark, output_dir).models()
    assert to_sorted_tuples(current_models_df.drop("weights")) == [
        ("0005", f"models/{names[0]}", at("15 19:30:07")),
        ("a b_+c", f"models/{names[2]}", at("13 00:00")),
    ]
    vectors_df = current_models_df.selectExpr(
        "*", "explode(sequence(0, 200)) AS n"
    ).selectExpr(
        "*",
        "transform(sequence(1, 15), slot -> sign(n) * pmod(hash(n, slot), 120)) AS features",
    )
    for row in records(score(vectors_df)):
        assert row["forecast_class"] == models[
            row["model_path"].removeprefix("models/")
        ].predict(row["features"])
    assert to_sorted_tuples(score(vectors_df, unrolled=False)) == to_sorted_tuples(
        score(vectors_df)
    )


def test_exported_models_load_in_mllib_for_arbitrary_target_ids(
    spark, folder_with, output_dir
):
    rng = random.Random(7)
    target_ids = ["0005", "../临 %" * 100, "7" * 101]
    weights = [rng.gauss(0, 0.1) for _ in range(150)]
    vector = [rng.uniform(0, 99) for _ in range(15)]
    data_dir = folder_with(
        saved_models=[("shared", 15, 11, weights, at("15 19:30:07"))],
        model_registry=[
            (n, target, "shared", at("15 20:00")) for n, target in enumerate(target_ids)
        ],
    )
    export_model_folders(spark, data_dir, output_dir)
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in list_data_files(output_dir)
    }
    export_model_folders(spark, data_dir, output_dir)
    assert {
        path: path.stat().st_mtime_ns for path in list_data_files(output_dir)
    } == original_mtimes

    paths = dict(to_sorted_tuples(EXPORTED_MODELS.open(spark, output_dir).read()))
    assert len(set(paths.values())) == len(target_ids) and paths["0005"].endswith(
        "/models/0005_20240515193007"
    )
    for path in paths.values():
        loaded_model = LogisticRegressionModel.load(spark.sparkContext, path)
        assert list(loaded_model.weights) == weights and loaded_model.predict(
            vector
        ) == brute_force.forecast(weights, vector)
