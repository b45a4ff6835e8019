"""Check that scratch data is kept while in use and deleted as soon as it is no longer needed."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from rankfolio.sources.scratch import frees_scratch, materialize, scratch_scope


def is_on_disk(df) -> bool:
    return all(Path(urlparse(file).path).exists() for file in df.inputFiles())


def test_scope_cleans_up_only_its_own_data_even_on_error(spark):
    unscoped_df = materialize(spark.range(3), "before")
    with scratch_scope(spark):
        outer_df = materialize(spark.range(3), "outer")
        with pytest.raises(LookupError), scratch_scope(spark):
            inner_df = materialize(spark.range(3), "inner")
            raise LookupError
        assert is_on_disk(outer_df) and not is_on_disk(inner_df)
    assert is_on_disk(unscoped_df) and not is_on_disk(outer_df)


def test_frees_scratch_keeps_result_and_deletes_intermediate_data(spark):
    intermediate_dfs = []

    @frees_scratch
    def sum_ids(df):
        intermediate_dfs.append(materialize(df, "working"))
        return intermediate_dfs[0].groupBy().sum("id")

    original_conf = dict(spark.conf.getAll)
    assert sum_ids(spark.range(5)).first()[0] == 10
    assert not is_on_disk(intermediate_dfs[0])
    assert dict(spark.conf.getAll) == original_conf
