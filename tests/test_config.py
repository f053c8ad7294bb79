"""Tests for configuration loading and the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from terrashelf.config import MAX_PRODUCTS, MAX_PRODUCTS_SETTING, ArchiveConfig, Extent
from terrashelf.sources.locations import read_config
from terrashelf.workspace import run_concurrently, get_shared_folder
from tests.support.odd_archive import PRODUCTS
from tests.support.rows import SITE, make_dataframe, product
from tests.support.settings import session_settings

EXAMPLE = Path(__file__).parents[1] / "examples" / "archive.yaml"


def test_example_config_loads_with_defaults():
    config = ArchiveConfig.from_yaml(EXAMPLE.read_text())
    first, second = config.products
    assert config.root_catalog == f"{config.base_url}/catalog.json"
    assert first.extent == Extent(config.extent.spatial, ("2014-01-01T00:00:00Z", None))
    assert (second.extent, second.suite, second.keywords) == (config.extent, None, None)


def test_accepts_config_key_aliases():
    yaml_text = """
        homepage: https://www.tiles.example/
        license: {name: Made-up Terms, short_name: MUT-1, link: https://terms.example/}
        contact: {name: Tile Desk, organization: Tiles}
        aws-domain: https://tiles.example
        root-catalog: https://tiles.example/top.json
        aus-extent: {spatial: [1, 2, 3, 4], temporal: [null, null]}
        products: []
    """
    config = ArchiveConfig.from_yaml(yaml_text, bucket="tiles")
    assert (config.bucket, config.contact_name, config.base_url) == (
        "tiles",
        "Tile Desk",
        "https://tiles.example",
    )
    assert (config.root_catalog, config.extent.spatial) == (
        "https://tiles.example/top.json",
        (1, 2, 3, 4),
    )
    with pytest.raises(ValueError, match="lacks the setting 'bucket'"):
        ArchiveConfig.from_yaml(yaml_text)


def test_products_loaded_from_table_preserve_order(archive):
    assert [actual.prefix for actual in archive.config.products] == [
        expected["prefix"] for expected in PRODUCTS
    ]


def test_rejects_invalid_config(spark):
    with pytest.raises(ValueError, match="at least one catalog template"):
        ArchiveConfig.from_mapping(SITE | {"products": [product("p", "p", [])]})
    with pytest.raises(ValueError, match="at most"):
        ArchiveConfig.from_mapping(
            SITE | {"products": [product("p", "p")] * (MAX_PRODUCTS + 1)}
        )
    with pytest.raises(ValueError, match="corner_order"):
        ArchiveConfig.from_mapping(
            SITE | {"products": [], "corner_order": ["ll", "ur"]}
        )
    with pytest.raises(ValueError, match="exactly one row"):
        ArchiveConfig.from_tables(make_dataframe(spark, "site_config", [SITE, SITE]))


def make_mock_session(master, checkpoint_dir):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session(master, None))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(5).count())
        )
    assert finished == [5]


def test_product_limit_is_configurable(spark, odd):
    with session_settings(spark, {MAX_PRODUCTS_SETTING: "3"}), pytest.raises(
        ValueError, match="at most 3 products"
    ):
        read_config(spark, odd.folder)
    oversized_config = SITE | {"products": [product("p", "p")] * (MAX_PRODUCTS + 1)}
    assert (
        len(ArchiveConfig.from_mapping(oversized_config, MAX_PRODUCTS + 1).products)
        == MAX_PRODUCTS + 1
    )
