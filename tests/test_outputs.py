"""Tests for the shared directory, atomic outputs and incrementally committed tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from abasto.errors import ConfigurationError, InputError
from abasto.session import (
    CHECKPOINT_DIR,
    checkpoint,
    make_unique_path,
    run_concurrently,
    get_shared_dir,
)
from abasto.sources.outputs import VersionedOutput
from tests.support import fail, frame

SCHEMA = "key int, value int"


def test_checkpoints_and_temp_outputs_use_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
    assert Path(make_unique_path(spark, "job")).is_relative_to(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    with pytest.raises(ConfigurationError, match=CHECKPOINT_DIR):
        get_shared_dir(spark)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in range(9)]) == list(
        range(9)
    )
    with pytest.raises(InterruptedError):
        run_concurrently(spark, [spark.range(1).count, fail])


def test_interrupted_publish_keeps_previous_version_current(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the job's")
    output = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(InputError, match="No complete output"):
        output.current()
    output.replace("rows", spark.range(1))
    with pytest.raises(InterruptedError), output.publish() as version:
        version.write({"rows": spark.range(2)})
        fail()
    assert spark.read.parquet(output.current().part("rows")).count() == 1

    output.replace("rows", spark.range(3))
    assert spark.read.parquet(output.current().part("rows")).count() == 3
    assert (tmp_path / "notes.txt").exists()


def test_publish_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(InputError, match="label"), VersionedOutput(
        spark, str(tmp_path)
    ).publish("../x"):
        pass
