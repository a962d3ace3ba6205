"""Tests for the I/O cost of reading a landing directory."""

from pannier.sinks.paths import SharedPath
from pannier.sources.landing import Landing
from tests.helpers import configured


def test_only_splittable_files_are_opened_to_find_splits(spark, tmp_path):
    # The exports are synthetic test data; the numbered lines have no significance.
    for name, n_lines in (("small", 3), ("large", 2000)):
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{i},milk\n" for i in range(n_lines))
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        lines = Landing(SharedPath(spark, str(tmp_path))).read()
        assert lines.count() == 2003
        # Spark has already listed the file, so deleting it makes any attempt to open it fail.
        (tmp_path / "small.csv").unlink()
        assert lines.filter("is_split").count() == 2000
