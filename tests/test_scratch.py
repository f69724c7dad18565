from tillmart.sources import files
from tillmart.sources.scratch import (
    CheckpointChain,
    create_scratch_dir,
    get_checkpoint_dir,
    stash,
)


def test_checkpoint_chain_retains_only_input_latest_checkpoint_and_persistent_dirs(
    spark,
):
    def list_scratch_dirs():
        return set(
            files.glob_paths(spark, files.join(get_checkpoint_dir(spark), "scratch-*"))
        )

    def increment_ids(df):
        inner_chain = CheckpointChain(stash(df))
        return inner_chain.advance(lambda inner_df: inner_df.selectExpr("id + 1 AS id"))

    input_df = stash(spark.range(3))
    initial_dirs = list_scratch_dirs()
    chain = CheckpointChain(input_df)
    chain.advance(lambda df: create_scratch_dir(spark, lasting=True) and df)
    for _ in range(2):
        chain.advance(increment_ids)
        assert len(list_scratch_dirs() - initial_dirs) == 2
    assert sorted(row.id for row in chain.table.collect()) == [2, 3, 4]
    assert initial_dirs < list_scratch_dirs() and input_df.count() == 3
