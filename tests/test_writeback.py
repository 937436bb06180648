"""Upload files contain each missing record exactly once, across reruns and interrupted runs."""

import pytest

from fieldtally.jobs.writeback import platform_writeback
from fieldtally.jobs.writeback_sql import MISSING_RECORDS
from tests.compare import assert_matches_sql
from tests.tables import append_parquet_file, tangled_tables, write_tables


@pytest.mark.parametrize("tables", ["sample", "empty"])
def test_upload_files_contain_missing_records(spark, request, tables):
    source = request.getfixturevalue(tables)
    assert_matches_sql(platform_writeback(spark, source), source, MISSING_RECORDS)


def test_reruns_write_only_unexported_records(spark, tmp_path):
    tables = tangled_tables(seed=1)
    survey_responses = tables.pop("message_surveys")
    source = write_tables(
        tmp_path / "in", **tables, message_surveys=survey_responses[:40]
    )
    uploads_dir = tmp_path / "uploads"

    def export_and_verify() -> None:
        exported = platform_writeback(spark, source, output=str(tmp_path))
        assert assert_matches_sql(exported, source, MISSING_RECORDS) > 0

    export_and_verify()
    (csv_file,) = uploads_dir.glob("run=1/for_state=PA/*.csv")
    assert csv_file.read_text().startswith("person_id,state,day,kind\n")
    # Simulate a run that was interrupted before committing this file.
    (uploads_dir / "run=1/_temporary").mkdir()
    csv_file.rename(uploads_dir / "run=1/_temporary" / csv_file.name)
    export_and_verify()
    append_parquet_file(source, "message_surveys", survey_responses)
    export_and_verify()
    export_and_verify()
    assert sorted(run.name for run in uploads_dir.iterdir()) == [
        "run=1",
        "run=2",
        "run=3",
    ]
