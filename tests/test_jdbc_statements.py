from quaylake.sources import jdbc
from quaylake.specs import BERTHING, CARGO


def test_create_table_has_limits_and_key():
    sql = jdbc.create_table_sql(BERTHING, "atracacao_fato")
    assert '"cd_tup" VARCHAR(10)' in sql and '"berco" VARCHAR(100)' in sql
    assert '"data_atracacao" TIMESTAMP' in sql and '"id_atracacao" BIGINT NOT NULL' in sql
    assert sql.endswith('PRIMARY KEY ("id_atracacao"))')


def test_merge_updates_every_column_and_inserts():
    sql = jdbc.merge_sql(CARGO, "carga_fato", "stage")
    assert 'ON t."id_carga" = s."id_carga"' in sql
    assert '"id_atracacao" = CAST(s."id_atracacao" AS BIGINT)' in sql
    assert sql.count("WHEN MATCHED") == 1 and sql.count("WHEN NOT MATCHED") == 1
    assert '"id_carga" = CAST' not in sql.split("WHEN NOT MATCHED")[0]
