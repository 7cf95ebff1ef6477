"""Tests for the file ingestion jobs. All lines and archives are synthetic."""

import random
from datetime import datetime

import pytest

from halfstar.functions.scale import RATING_VALUES
from halfstar.jobs import dataset, ingest
from halfstar.jobs.study import run_study
from halfstar.plans.catalog import QUERIES, get_sql_definition
from halfstar.sources.store import TableStore
from halfstar.sources.tables import load_table
from tests.support import (
    add_parquet_file,
    assert_tables_equal,
    run_sql,
    stopping_before_commit,
    collect_sorted,
    create_zip_archive,
)

EPOCH = datetime(1970, 1, 1)

STUDY_REPORTS = {
    "profile": ["distinct_counts", "sparsity_grid", "rating_boxplot"],
    "scores": ["sweep_item", "sweep_item_user", "baseline_scores", "model_comparison"],
    "effects": [
        "item_effects",
        "user_effects",
        "effect_histogram",
        "shrinkage_comparison",
        "best_worst_items",
        "best_worst_items_regularized",
    ],
}


def create_input_dir(path, files):
    path.mkdir()
    for name, content in files.items():
        (path / name).write_bytes(content)
    return str(path)


@pytest.fixture(scope="module")
def archive_folder(tmp_path_factory):
    rng = random.Random(4)
    files = {"9.zip": b"not a zip"}
    for archive in range(1, 4):
        ratings = (
            f"{rng.randrange(150)}::{rng.randrange(60) * (n % 2)}::{rng.choice(RATING_VALUES)}::{n}"
            for n in range(300)
        )
        movies = (
            f"{item}::Movie {item % 50} of {archive}::Drama"
            for item in range(archive, 55)
        )
        files[f"{archive}.zip"] = create_zip_archive(
            {
                "x/ratings.dat": "\n".join(["header", *ratings]),
                "x/movies.dat": "\n".join(movies),
            }
        )
    return create_input_dir(tmp_path_factory.mktemp("study") / "archives", files)


def test_ingest_joins_movies_per_archive_and_accepts_or_rejects_every_line(
    spark, tmp_path
):
    bad_lines = ["", "1,5,4,0", "x::5::4::0", "1::::4::0", "1::5::NA::0", "1::5::9::0"]
    zip_bytes = create_zip_archive(
        {
            "ratings.dat": "\n".join(["1::5::4::0", *bad_lines, "2::6::1::"]),
            "movies.dat": "x::No id::\n5::Zed::A\n5::Abe::B",
        }
    )
    files = {
        "1.zip": zip_bytes,
        "2.zip": create_zip_archive({"ratings.dat": "1::5::4::0"}),
        "3.zip": zip_bytes[:50],
    }
    archives = create_input_dir(tmp_path / "archives", files)
    with stopping_before_commit():
        ingest.ingest_archives(spark, archives, f"{tmp_path}/out")
    for _ in range(2):
        store = ingest.ingest_archives(spark, archives, f"{tmp_path}/out")

    assert collect_sorted(store.read("ratings")) == [
        (1, 1, 1, 5, 4, EPOCH, "Zed", "A"),
        (1, 8, 2, 6, 1, None, None, None),
        (2, 1, 1, 5, 4, EPOCH, None, None),
    ]
    reasons = [
        "blank_line",
        "not_four_fields",
        "no_user",
        "no_item",
        "no_rating",
        "off_scale",
    ]
    rejected = store.read("rejected_lines").select("line_no", "reason")
    assert collect_sorted(rejected) == list(enumerate(reasons, start=2))
    assert collect_sorted(store.read("problems")) == [
        (2, "2.zip", "movies.dat", "missing_member"),
        (3, "3.zip", "movies.dat", "unreadable_archive"),
        (3, "3.zip", "ratings.dat", "unreadable_archive"),
    ]


def test_incremental_ingest_handles_new_changed_and_deleted_archives(spark, tmp_path):
    def create_user_archive(user):
        return create_zip_archive({"ratings.dat": f"{user}::5::4::0\nbad {user}"})

    def run_ingest(**kwargs):
        store = ingest.ingest_archives(spark, archives, f"{tmp_path}/out", **kwargs)
        users = [
            user for (user,) in collect_sorted(store.read("ratings").select("user_id"))
        ]
        lines = collect_sorted(store.read("rejected_lines").select("line"))
        assert lines == sorted((f"bad {user}",) for user in users)
        assert store.read("problems").where("archive_id < 9").count() == len(users)
        assert store.read("problems").where("archive_id = 9").count() == 2
        assert collect_sorted(store.read("skipped_files")) == [("notes", "not_a_zip")]
        return users, [commit.kind for commit in store.commits()]

    files = {
        "1.zip": create_user_archive(1),
        "2.zip": create_user_archive(2),
        "9.zip": b"",
        "notes": b"?",
    }
    archives = create_input_dir(tmp_path / "archives", files)
    assert run_ingest() == run_ingest() == ([1, 2], ["full"])

    (tmp_path / "archives/3.zip").write_bytes(create_user_archive(3))
    with stopping_before_commit():
        run_ingest()
    assert run_ingest() == ([1, 2, 3], ["full", "added"])

    (tmp_path / "archives/1.zip").unlink()
    (tmp_path / "archives/2.zip").write_bytes(create_user_archive(4))
    assert run_ingest() == run_ingest(reread=True) == ([3, 4], ["full"])


def test_skipped_file_is_reported_only_while_it_exists(spark, tmp_path):
    def run_ingest():
        store = ingest.ingest_archives(spark, archives, f"{tmp_path}/out")
        return store.read("ratings").count(), collect_sorted(
            ingest.get_skipped_files(store)
        )

    partial_file = tmp_path / "z/1.zip._COPYING_"
    expected_skipped = [("1.zip._COPYING_", "still_copying")]
    content = create_zip_archive({"ratings.dat": "1::5::4::0"})
    archives = create_input_dir(
        tmp_path / "z", {"0.zip": content, partial_file.name: content}
    )
    assert run_ingest() == (1, expected_skipped)
    partial_file.rename(tmp_path / "z/1.zip")
    assert run_ingest() == (2, [])
    partial_file.write_bytes(content)
    assert run_ingest() == (2, expected_skipped)
    assert [c.kind for c in TableStore(spark, f"{tmp_path}/out").commits()] == [
        "full",
        "added",
        "added",
    ]


def test_text_export_ingest_picks_min_title_and_is_idempotent(spark, tmp_path):
    ratings = create_input_dir(
        tmp_path / "r", {"a": b"1::5::4::0\r\n1::5::4::0\rbad", "b": b"2::6::1::0"}
    )
    movies = create_input_dir(
        tmp_path / "m", {"a": "5::é::A\n?::x::y".encode(), "b": b"5::z::C\n5::z::B"}
    )
    for _ in range(2):
        store = ingest.ingest_text_export(spark, ratings, movies, f"{tmp_path}/out")
    assert collect_sorted(store.read("ratings")) == [
        (1, 5, 4, EPOCH, "z", "B"),
        (1, 5, 4, EPOCH, "z", "B"),
        (2, 6, 1, EPOCH, None, None),
    ]
    assert collect_sorted(store.read("rejected_rating_lines")) == [
        ("a", "bad", "not_four_fields")
    ]
    assert collect_sorted(store.read("rejected_movie_lines")) == [
        ("a", "?::x::y", "no_item")
    ]


@pytest.mark.parametrize("step", [1, -1], ids=["first", "last"])
def test_line_with_bom_is_rejected_regardless_of_position(spark, tmp_path, step):
    lines = ["\ufeff1::5::4::0", "2::5::3::0"]
    ratings = create_input_dir(
        tmp_path / "r", {"a b+é": "\n".join(lines[::step]).encode(), "empty": b""}
    )
    store = ingest.ingest_text_export(spark, ratings, ratings, f"{tmp_path}/out")
    assert collect_sorted(store.read("ratings").select("user_id")) == [(2,)]
    assert collect_sorted(store.read("rejected_rating_lines").drop("file")) == [
        (lines[0], "no_user")
    ]


def test_text_export_ingest_reads_hidden_files_and_reports_partial_copies(
    spark, tmp_path
):
    files = {
        "a": b"1::5::4::0",
        "_b.dat": b"2::5::4::0",
        "c._COPYING_": b"3::5",
        "_SUCCESS": b"{}",
    }
    sources = create_input_dir(tmp_path / "r", files), create_input_dir(
        tmp_path / "m", {".m": b"5::T::G"}
    )
    store = ingest.ingest_text_export(spark, *sources, f"{tmp_path}/out")
    assert collect_sorted(store.read("ratings").select("user_id", "title")) == [
        (1, "T"),
        (2, "T"),
    ]
    assert collect_sorted(store.read("skipped_files")) == [
        ("c._COPYING_", "still_copying")
    ]
    assert store.read("rejected_rating_lines").isEmpty()


def test_split_validation_accepts_prepared_split_and_rejects_invalid_splits(
    spark, archive_folder, tmp_path
):
    split_store = ingest.prepare_train_test(spark, archive_folder, str(tmp_path))
    ingested = TableStore(spark, f"{tmp_path}/ingested").read("ratings")
    train = split_store.read("train")
    test = split_store.read("test")
    assert_tables_equal(train.union(test), ingested)
    with pytest.raises(ingest.SplitValidationError, match="do not occur in train"):
        ingest.validate_split(ingested, train.where("item_id <> 0"), test)
    with pytest.raises(ingest.SplitValidationError, match="are not the 900 ingested"):
        ingest.validate_split(ingested, train, train.limit(test.count()))


def test_interrupted_study_resumes_and_reports_match_queries(
    spark, archive_folder, tmp_path
):
    output = f"{tmp_path}/out"
    tables_dir = tmp_path / "tables"
    with stopping_before_commit(to="/scores/"):
        run_study(spark, archive_folder, output)
    committed_stores = [
        TableStore(spark, f"{output}/{name}") for name in ("ingested", "sets")
    ]
    commits_before = [store.commits() for store in committed_stores]
    scores = run_study(spark, "a folder that is no longer needed", output).collect()
    assert [store.commits() for store in committed_stores] == commits_before
    assert [row.n_train + row.n_test for row in scores] == [900] * 4

    ingested = committed_stores[0].read("ratings")
    ratings_with_ids = ingested.selectExpr(
        "concat(archive_id, ':', line_no) AS rating_id",
        "user_id",
        "item_id",
        "rating",
        "rated_at",
    )
    ratings_with_ids.write.parquet(f"{tables_dir}/ratings.parquet")
    titles = ingested.groupBy("item_id").agg({"title": "min"}).toDF("item_id", "title")
    titles.write.parquet(f"{tables_dir}/movies.parquet")
    for section, names in STUDY_REPORTS.items():
        for name in names:
            report = (
                TableStore(spark, f"{output}/{section}")
                .read(name)
                .drop("n_train", "n_test")
            )
            assert_tables_equal(report, run_sql(tables_dir, get_sql_definition(name)))


def test_study_without_archives_returns_null_scores(spark, tmp_path):
    scores = run_study(
        spark, create_input_dir(tmp_path / "archives", {}), f"{tmp_path}/out"
    )
    assert (
        collect_sorted(scores.select("lam", "rmse", "n_train", "n_test"))
        == [(None, None, 0, 0)] * 4
    )


def test_study_accepts_custom_test_fraction_seed_and_grid(
    spark, archive_folder, tmp_path
):
    best = max(
        run_study(
            spark, archive_folder, str(tmp_path), 0.3, seed=4, grid=[2, 7]
        ).collect()
    )
    assert best.lam in (2, 7) and 200 < best.n_test <= 274
    sweep = TableStore(spark, f"{tmp_path}/scores").read("sweep_item")
    assert collect_sorted(sweep.select("lam")) == [(2,), (7,)]


def test_import_assigns_ids_across_sources_and_writes_queryable_tables(spark, tmp_path):
    members = {
        "ratings.dat": "2::5::1::0\n1::5::4::0\nbad",
        "movies.dat": "5::B::x\n7::::y",
    }
    sources = (
        create_input_dir(
            tmp_path / "z",
            {"1.zip": create_zip_archive(members), "2.zip": b"not a zip"},
        ),
        create_input_dir(tmp_path / "r", {"a": b"1::5::4::0\n1::5::5::\n1::6::9::0"}),
        create_input_dir(tmp_path / "m", {"a": b"5::A::z\n7::C::\n?"}),
    )
    data_dir = f"{tmp_path}/data"
    dataset.import_dataset(spark, data_dir, ratings_folder=sources[1])
    assert collect_sorted(QUERIES["distinct_titles"](spark, data_dir)) == [(5, None)]

    store = dataset.import_dataset(spark, data_dir, *sources)
    assert collect_sorted(load_table(spark, data_dir, "ratings")) == [
        (1, 1, 5, 5, None),
        (2, 1, 5, 4, EPOCH),
        (3, 1, 5, 4, EPOCH),
        (4, 2, 5, 1, EPOCH),
    ]
    assert collect_sorted(load_table(spark, data_dir, "movies")) == [
        (5, "A", "z"),
        (7, "", "y"),
    ]
    error_tables = "rejected_rating_lines", "rejected_movie_lines", "problems"
    assert [store.read(name).count() for name in error_tables] == [2, 1, 2]


def test_training_from_archives_produces_comparison_and_servable_model(
    spark, archive_folder, tmp_path
):
    output = f"{tmp_path}/out"
    scores = dataset.train_from_exports(spark, output, archive_folder, grid=[1, 5])
    expected = QUERIES["model_comparison"](spark, f"{output}/data", grid=[1, 5])
    assert_tables_equal(scores.drop("n_train", "n_test"), expected)

    add_parquet_file(tmp_path / "requests", "score_requests", [(1, None, 0, None)])
    prediction = QUERIES["predict_requests"](
        spark, f"{tmp_path}/requests", folder=output
    ).first()
    assert prediction.item_known and 0.5 < prediction.fallback_prediction < 5
