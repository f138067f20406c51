"""Constants, data lake layout and table schemas for the work-order domain."""

from dataclasses import dataclass

REPORT_YEAR = 2022

# Domain values as they appear in the plant's forms, sheets and tag lists.
MONTH_NAMES = (
    "JANEIRO",
    "FEVEREIRO",
    "MARÇO",
    "ABRIL",
    "MAIO",
    "JUNHO",
    "JULHO",
    "AGOSTO",
    "SETEMBRO",
    "OUTUBRO",
    "NOVEMBRO",
    "DEZEMBRO",
)
MONTHS = range(1, 13)
SECTORS = ("empanados", "pão de queijo", "geral")
ALL_SECTORS = "TODOS_OS_SETORES"

MAINTENANCE = "MANUTENÇÃO"
DEVELOPMENT = "DESENVOLVIMENTO"
ADAPTATION = "ADEQUAÇÃO"

CORRECTIVE = "CORRETIVA_CONFIRMADA"
PREVENTIVE = "PREVENTIVA_CONFIRMADA"
PROBABLY_PREVENTIVE = "PREVENTIVA_PROVAVEL_NAO_CONFIRMADA"
NOT_ASSESSED = "NAO_AVALIADA"
NO_CASE = "SEM_VINCULO_DOCUMENTADO"

# Stage codes and statuses as they appear in evidence records.
INVENTORY_STAGE = "AB00"
REBUILD_STAGE = "AB01"
SOURCE_CHECK_STAGE = "AB02"
CLASSIFICATION_CHECK_STAGE = "AB03"
SILVER_STAGE = "AB04"
SOURCE_STAGES = (
    INVENTORY_STAGE,
    REBUILD_STAGE,
    SOURCE_CHECK_STAGE,
    CLASSIFICATION_CHECK_STAGE,
    SILVER_STAGE,
)
SOURCE_SUMMARY_STAGE = "ORIGEM"
GOLD_STAGE = "GO01"
LOAD = "LOAD"
REFRESH_STAGE = "REFRESH"
WAREHOUSE_CHECK_STAGE = "SQL01"
MIRROR_STAGE = "AZ02"
FINAL_AUDIT_STAGE = "FINAL01"
VERDICT = "VERDICT"
MANIFEST_STAGE = "MANIFEST"
QUARANTINE_STAGE = "QUARANTINE"
ARCHIVE_READ_STAGE = "ARCHIVE"
ORDER_HISTORY_STAGE = "HISTORY"
LABEL_REPORT_STAGE = "LABELS"
REPRODUCTION_STAGE = "REPRODUCE"
CATALOG_STAGE = "CATALOG"
SEAL_STAGE = "SEAL"
SEAL_CHECK_STAGE = "VERIFY"

APPROVED = "APROVADO"
FAILED = "REPROVADO"
FINISHED_APPROVED = "CONCLUIDO_APROVADO"
FINISHED_WITH_FINDINGS = "CONCLUIDO_COM_PENDENCIAS"
INCOMPLETE = "INCOMPLETO_SEM_DOCUMENTACAO"

# Paths relative to the lake root.
LANDING_FOLDER = "datalake/00_landing"
QUALITY_FOLDER = "quality"
# Path templates for a run's annual workbook and its classified copy. The placeholder is the run id.
ANNUAL_WORKBOOK = "quality/AB01/%s/A-OS_2022_gerado.xlsx"
CLASSIFIED_WORKBOOK = "quality/AB02/manual-%s/classificacao_setor_os_2022.xlsx"

MONEY_TYPE = "decimal(18,2)"
QUANTITY_TYPE = "decimal(18,3)"
AMOUNT_TYPE = "decimal(18,6)"

# Tab name and column headers of the annual sheet, in column order.
ANNUAL_SHEET_NAME = "OS_2022"
CLASSIFIED_HEADERS = {
    "month_name": "mês",
    "order_id": "formulário",
    "provider": "prestador solicitado",
    "order_type": "tipo",
    "control_number": "número de controle",
    "defect_text": "descrição do defeito",
    "asset_label": "área/equipamento",
    "sector": "setor",
    "site": "local",
    "service_text": "descrição do serviço realizado",
    "parts_text": "peças e equipamentos necessários",
    "quantity": "qtd",
    "unit_price": "valor unit",
    "total_value": "valor total",
}
CLASSIFIED_COLUMNS = tuple(CLASSIFIED_HEADERS)
ANNUAL_COLUMNS = tuple(name for name in CLASSIFIED_COLUMNS if name != "sector")

# Decimal scale of each numeric column in Silver.
NUMBER_SCALES = {"quantity": 3, "unit_price": 2, "total_value": 2}


@dataclass(frozen=True)
class Layer:
    """A data lake layer with its publishing stage, snapshot location and schema."""

    name: str
    stage: str
    folder: str
    file_name: str
    # One (name, data type, name in stored snapshots) tuple per column.
    layout: tuple[tuple[str, str, str], ...]

    @property
    def types(self) -> dict[str, str]:
        return {name: data_type for name, data_type, _ in self.layout}

    @property
    def stored_types(self) -> dict[str, str]:
        return {stored_name: data_type for _, data_type, stored_name in self.layout}

    def location(self, run_id: str) -> str:
        """Return the path of a run's snapshot, relative to the lake root."""
        return f"{self.folder}/{run_id}/{self.file_name}"


SILVER_LAYER = Layer(
    name="silver",
    stage=SILVER_STAGE,
    folder="datalake/02_silver",
    file_name="os_2022_silver.parquet",
    layout=(
        ("order_id", "string", "formulario_os"),
        ("order_year", "smallint", "ano"),
        ("order_month", "tinyint", "mes_numero"),
        ("month_name", "string", "mes"),
        ("sector", "string", "setor"),
        ("provider", "string", "prestador_solicitado"),
        ("order_type", "string", "tipo"),
        ("control_number", "string", "numero_controle"),
        ("defect_text", "string", "descricao_defeito"),
        ("asset_label", "string", "area_equipamento"),
        ("site", "string", "local"),
        ("service_text", "string", "descricao_servico_realizado"),
        ("parts_text", "string", "pecas_equipamentos_necessarios"),
        ("quantity", QUANTITY_TYPE, "qtd"),
        ("unit_price", MONEY_TYPE, "valor_unitario_brl"),
        ("total_value", MONEY_TYPE, "valor_total_brl"),
    ),
)
SILVER_TYPES = SILVER_LAYER.types
ORDER_COLUMNS = tuple(SILVER_TYPES)

GOLD_LAYER = Layer(
    name="gold",
    stage=GOLD_STAGE,
    folder="datalake/03_gold",
    file_name="kpis_mes_tipo_setor.parquet",
    layout=(
        ("order_year", "bigint", "ano"),
        ("order_month", "bigint", "mes_numero"),
        ("month_name", "string", "mes"),
        ("order_type", "string", "tipo"),
        ("sector", "string", "setor"),
        ("order_count", "bigint", "os_registradas"),
        ("total_value", MONEY_TYPE, "valor_registrado_brl"),
    ),
)
GOLD_KEYS = ("order_year", "order_month", "month_name", "order_type", "sector")


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension: its name, its key, and the order columns that the key replaces."""

    name: str
    key: str
    columns: tuple[str, ...]

    @property
    def label(self) -> str:
        return self.columns[-1]


MONTH_DIMENSION = Dimension(
    "month", "month_key", ("order_year", "order_month", "month_name")
)
ASSET_DIMENSION = Dimension("asset", "asset_key", ("asset_label",))
# Only the asset dimension grows with the orders. It comes last so the others are joined before any shuffle.
DIMENSIONS = (
    MONTH_DIMENSION,
    Dimension("sector", "sector_key", ("sector",)),
    Dimension("order_type", "type_key", ("order_type",)),
    Dimension("provider", "provider_key", ("provider",)),
    ASSET_DIMENSION,
)
FACT_COLUMNS = (
    "order_id",
    *(dimension.key for dimension in DIMENSIONS),
    "site",
    "control_number",
    "defect_text",
    "service_text",
    "parts_text",
    "quantity",
    "unit_price",
    "total_value",
)


def to_ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
