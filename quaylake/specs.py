"""Table specs for the two datasets: raw header, column name, Spark type and
text length limit, held once and used by the projection, the DDL, the checks
and the upsert."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Column:
    raw: str          # header text in the delivered file
    name: str         # column name in silver and in the fact table
    kind: str         # 'int', 'double', 'timestamp' or 'string'
    max_length: int | None = None  # character limit of text columns


@dataclass(frozen=True)
class Dataset:
    name: str         # 'atracacao' or 'carga', as used in paths and reports
    fact_table: str   # catalog table name of the fact
    key: str
    columns: tuple[Column, ...]
    archive_marker: str  # substring of the archive file name

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def raw_headers(self) -> list[str]:
        return [c.raw for c in self.columns]

    @property
    def text_columns(self) -> list[Column]:
        return [c for c in self.columns if c.kind == "string"]

    @property
    def typed_columns(self) -> list[Column]:
        return [c for c in self.columns if c.kind != "string"]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


# Berthings (vessel stays at a berth): the 20 delivered headers, in file order,
# with the fact column names, types and VARCHAR limits of the fact table.
BERTHING = Dataset(
    name="atracacao",
    fact_table="atracacao_fato",
    key="id_atracacao",
    archive_marker="Atracacao",
    columns=(
        Column("IDAtracacao", "id_atracacao", "int"),
        Column("CDTUP", "cd_tup", "string", 10),
        Column("IDBerco", "id_berco", "string", 10),
        Column("Berço", "berco", "string", 100),
        Column("Porto Atracação", "porto_atracacao", "string", 100),
        Column("Apelido Instalação Portuária", "apelido_instalacao", "string", 100),
        Column("Complexo Portuário", "complexo_portuario", "string", 100),
        Column("Tipo da Autoridade Portuária", "tipo_autoridade_portuaria", "string", 50),
        Column("Data Atracação", "data_atracacao", "timestamp"),
        Column("Data Chegada", "data_chegada", "timestamp"),
        Column("Data Desatracação", "data_desatracacao", "timestamp"),
        Column("Ano", "ano", "int"),
        Column("Mes", "mes", "string", 10),
        Column("Tipo de Operação", "tipo_operacao", "string", 50),
        Column("Tipo de Navegação da Atracação", "tipo_navegacao", "string", 50),
        Column("Nacionalidade do Armador", "nacionalidade_armador", "string", 50),
        Column("Município", "municipio", "string", 100),
        Column("UF", "uf", "string", 50),
        Column("SGUF", "sigla_uf", "string", 10),
        Column("Região Geográfica", "regiao_geografica", "string", 50),
    ),
)

# Cargo movements: the 11 delivered headers, in file order, with the fact
# column names, types and VARCHAR limits of the fact table.
CARGO = Dataset(
    name="carga",
    fact_table="carga_fato",
    key="id_carga",
    archive_marker="Carga",
    columns=(
        Column("IDCarga", "id_carga", "int"),
        Column("IDAtracacao", "id_atracacao", "int"),
        Column("Origem", "origem", "string", 10),
        Column("Destino", "destino", "string", 10),
        Column("CDMercadoria", "cd_mercadoria", "string", 10),
        Column("Tipo Operação da Carga", "tipo_operacao", "string", 50),
        Column("Natureza da Carga", "natureza_carga", "string", 50),
        Column("Sentido", "sentido", "string", 20),
        Column("TEU", "teu", "int"),
        Column("QTCarga", "qt_carga", "int"),
        Column("VLPesoCargaBruta", "vl_peso_carga_bruta", "double"),
    ),
)

DATASETS = {BERTHING.name: BERTHING, CARGO.name: CARGO}

# Spark SQL types of silver columns (keys are 32-bit in the delivered text).
SILVER_TYPES = {"int": "int", "double": "double", "timestamp": "timestamp_ntz", "string": "string"}


def fact_type(ds: Dataset, col: Column) -> str:
    """Spark SQL type of a fact column; keys are widened to bigint in the fact."""
    if col.name == ds.key or (ds is CARGO and col.name == "id_atracacao"):
        return "bigint"
    return SILVER_TYPES[col.kind]


def silver_ddl(ds: Dataset, with_batch_year: bool = True) -> str:
    cols = [f"`{c.name}` {SILVER_TYPES[c.kind]}" for c in ds.columns]
    if with_batch_year:
        cols = ["`batch_year` int"] + cols
    return ", ".join(cols)


def fact_ddl(ds: Dataset) -> str:
    return ", ".join(f"`{c.name}` {fact_type(ds, c)}" for c in ds.columns)
