"""Tables replaced together: all old or all new, whatever stops the job."""

import pytest

from revstream.sources.versions import MARK, read_current, replace_together


def test_a_crash_leaves_the_old_tables(spark, tmp_path):
    path = str(tmp_path / "store")
    assert read_current(spark, path, "a") is None

    def tables(n, fail=False):
        def last(made):
            if fail:
                raise RuntimeError("stopped on purpose between two tables")
            return made["a"].selectExpr("id + 1 AS next")
        return {"a": lambda made: spark.range(n), "b": last}

    def current():
        return read_current(spark, path, "a").count(), read_current(spark, path, "b").count()
    assert replace_together(spark, path, tables(3)) == 1
    with pytest.raises(RuntimeError):
        replace_together(spark, path, tables(5, fail=True))
    assert current() == (3, 3) and not (tmp_path / "store" / "version=2" / MARK).exists()
    assert replace_together(spark, path, tables(4)) == 3
    assert current() == (4, 4)
