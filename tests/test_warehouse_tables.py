"""Catalog star tables: columns, length limits and defaults of the schema."""

from __future__ import annotations

import pytest

from roadstar.plans.warehouse import create_star_tables
from roadstar.schemas import STAR_SCHEMAS
from roadstar.sources.staging import work_database
from roadstar.sources.tables import shared_root, unique_name


def test_create_star_tables(spark):
    name = unique_name("star_ddl")
    db = work_database(spark, f"{shared_root(spark)}/roadstar/{name}", name)
    names = create_star_tables(spark, db)
    for name in names:
        table = name.split(".")[1]
        assert spark.table(name).columns == STAR_SCHEMAS[table].fieldNames()
    spark.sql(f"INSERT INTO {db}.ft_sinistros (sk_sinistro, id_original) VALUES (1, 7)")
    row = spark.table(f"{db}.ft_sinistros").first()
    assert (row.qtd_mortos, row.qtd_pessoas) == (0, 0)
    with pytest.raises(Exception):
        spark.sql(f"INSERT INTO {db}.dm_local (sk_local, uf) VALUES (1, 'BAH')").collect()
