"""Tests for the end-to-end study pipeline, its report, and the CLI."""

import pytest

from halfstar import cli
from halfstar.plans.study import StageRunner
from halfstar.queries import effects, exploration, ingestion, tuning
from halfstar.storage.publish import OutputFolder
from tests.helpers import assert_same_rows, load, run_sql, stop_before_commit, zip_bytes


@pytest.fixture(scope="module")
def study(spark, odd, tmp_path_factory):
    """Run a study via the CLI on a directory of zip files, interrupt and resume it, and return its output folder."""
    root = tmp_path_factory.mktemp("study")
    (root / "zips").mkdir()
    for archive_id, _, content in (
        load(odd, "export_archives").dropna().itertuples(index=False)
    ):
        (root / "zips" / f"{archive_id}.zip").write_bytes(content)
    command = [
        "study",
        "--archives",
        str(root / "zips"),
        "--output",
        str(root / "output"),
    ]
    with stop_before_commit("final_model"):
        cli.main(command)
    cli.main(command)
    return OutputFolder(spark, str(root / "output"))


def write_study_as_input_tables(study, path):
    """Write the study's training set, validation set and movies as input tables for the reference SQL."""
    split = (study / "split").current()
    catalog = (study / "catalog").current()
    tables = {
        "ratings": split.table("train"),
        "holdout_ratings": split.table("validation"),
    }
    for name, df in (tables | {"movies": catalog.table("movies")}).items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return path


def test_resumed_study_reruns_only_the_unfinished_stage(study):
    finished = [
        "loads",
        "catalog",
        "split",
        "report",
        "leaderboard",
        "two_effect_model/model",
        "predictions",
    ]
    assert {(study / name).current().name for name in finished} == {"v000001"}
    assert (study / "final_model").current().name == "v000002"


def test_study_results_match_reference_sql_on_its_split(study, tmp_path):
    data_dir = write_study_as_input_tables(study, tmp_path)
    leaderboard = (study / "leaderboard").current().table("leaderboard")
    report = (study / "report").current()
    assert_same_rows(
        leaderboard.drop("method", "grain"),
        run_sql(tuning.MODEL_LEADERBOARD_SQL, data_dir),
    )
    assert_same_rows(
        report.table("genre_means"),
        run_sql(exploration.GENRE_RATING_STATS_SQL, data_dir),
    )
    assert all(report.row_counts.values())
    for stage, reference_sql in {
        "predictions": effects.FINAL_PREDICTIONS_SQL,
        "two_effect_model/predictions": tuning.TUNE_TWO_EFFECT_MODEL_SQL,
        "four_effect_model/predictions": tuning.TUNE_FOUR_EFFECT_MODEL_SQL,
    }.items():
        assert_same_rows(
            (study / stage).current().table("predictions"),
            run_sql(reference_sql, data_dir),
        )


def test_archives_to_predictions_returns_every_rating_once(
    spark, sample, folder, tmp_path
):
    with stop_before_commit("split"):
        ingestion.archives_to_predictions(spark, sample, folder.path)
    result = ingestion.archives_to_predictions(spark, sample, folder.path)
    loaded = ingestion.ingest_archives(spark, sample).select(
        "user_id", "movie_id", "rating", "ts"
    )
    assert_same_rows(result.drop("in_validation", "pred"), loaded)
    assert result.filter("in_validation != (pred IS NOT NULL)").isEmpty()
    predictions = (
        result.filter("in_validation").select("user_id", "movie_id", "pred").distinct()
    )
    assert_same_rows(
        predictions,
        run_sql(
            effects.FINAL_PREDICTIONS_SQL, write_study_as_input_tables(folder, tmp_path)
        ),
    )


def test_archives_to_study_results_returns_leaderboard_for_its_split(
    spark, odd, folder, tmp_path
):
    leaderboard = ingestion.archives_to_study_results(spark, odd, folder.path).drop(
        "method", "grain"
    )
    assert_same_rows(
        leaderboard,
        run_sql(
            tuning.MODEL_LEADERBOARD_SQL, write_study_as_input_tables(folder, tmp_path)
        ),
    )


def test_stage_reruns_when_input_changes(folder):
    runs = []

    def run_stage(seed, stage_fn=runs.append):
        StageRunner(folder, {"seed": seed}).run("stage", stage_fn)

    for seed in (1, 1, 2, 2):
        run_stage(seed)
    assert len(runs) == 2
    with stop_before_commit("second"):
        run_stage(
            3,
            lambda output_folder: [
                (output_folder / name).publish({}) for name in ("first", "second")
            ],
        )
    run_stage(2)
    assert len(runs) == 3


def test_rerun_replaces_the_report(spark, sample, odd, folder):
    exploration.exploration_report(spark, sample, folder.path)
    exploration.exploration_report(spark, odd, folder.path)
    assert_same_rows(
        folder.current().table("years"), run_sql(exploration.RATING_BY_YEAR_SQL, odd)
    )


def test_cli_lists_every_query_with_its_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(cli.available_queries())
    assert all(description.endswith(".") for description in descriptions.values())


def test_cli_runs_query_and_saves_result(spark, odd, tmp_path, capsys):
    cli.main(["run", "top_movies", "--data", odd, "--save", str(tmp_path / "top")])
    assert "Alpha (1995)" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
    with pytest.raises(SystemExit, match="--save"):
        cli.main(["run", "top_movies", "--data", odd, "--output", str(tmp_path)])


def test_cli_loads_text_and_zip_files(tmp_path, capsys):
    (tmp_path / "a.dat").write_text("11::22::3.5::44\n")
    (tmp_path / "a.zip").write_bytes(
        zip_bytes({"r": "11::22::3.5::44", "m": "22::Zipped (1999)::War"})
    )
    cli.main(
        [
            "load-lines",
            "--files",
            str(tmp_path / "*.dat"),
            "--output",
            str(tmp_path / "lines"),
        ]
    )
    assert "3.5" in capsys.readouterr().out
    member_args = ["--ratings-member", "r", "--movies-member", "m"]
    cli.main(
        [
            "ingest",
            "--archives",
            str(tmp_path),
            "--output",
            str(tmp_path / "zips"),
            *member_args,
        ]
    )
    assert "Zipped (1999)" in capsys.readouterr().out
