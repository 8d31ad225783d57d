"""Column names, feed layouts and constants shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

COMMERCIAL = "COMERCIAL"
EMERGENCY = "EMERGENCIAL"

# Channel ids of the unified table.
CHANNEL_IDS = {COMMERCIAL: 1001, EMERGENCY: 1002}

# Outcome labels as delivered by the feeds and the lookup sheet.
OUTCOME_DONE = "EFETIVA"
OUTCOME_FAILED = "N\u00c3O EFETIVA"  # "NÃO EFETIVA" in composed (NFC) form

# Suffix that the lookup sheet carries on some city labels.
CITY_SUFFIX = " - GO"

TIME_COLUMNS = ["requested_at", "travel_start", "travel_end", "work_start", "work_end"]


@dataclass(frozen=True)
class FeedSpec:
    """How one raw feed maps onto the shared line layout."""

    channel: str
    table: str
    renames: dict  # raw column -> shared column
    type_dimension: str  # lookup list that resolves order_type
    subtype_dimension: str  # lookup list that resolves order_subtype
    type_join: str  # "inner" or "left"

    @property
    def required(self) -> list[str]:
        shared = ["crew", "order_ref", "city", "order_type", "order_subtype", "outcome",
                  *TIME_COLUMNS]
        inverse = {v: k for k, v in self.renames.items()}
        return [inverse.get(c, c) for c in shared]


COMMERCIAL_FEED = FeedSpec(
    channel=COMMERCIAL,
    table="commercial_orders",
    renames={},
    type_dimension="service_type",
    subtype_dimension="service_subtype",
    type_join="inner",
)

EMERGENCY_FEED = FeedSpec(
    channel=EMERGENCY,
    table="emergency_orders",
    renames={
        "occurrence_ref": "order_ref",
        "cause": "order_type",
        "complaint": "order_subtype",
        "opened_at": "requested_at",
    },
    type_dimension="cause",
    subtype_dimension="complaint",
    type_join="left",
)

FEEDS = (COMMERCIAL_FEED, EMERGENCY_FEED)

# Lines after parsing: one schema for both feeds.
LINE_COLUMNS = [
    "channel", "crew", "order_ref", "order_no", "city", "order_type", "order_subtype",
    "outcome", *TIME_COLUMNS, "source_file", "loaded_at",
]

# Lookup sheet: eleven (id, label) lists side by side, in sheet order.
LOOKUP_LISTS = [
    "crew", "city", "outcome", "service_type", "service_subtype", "complaint", "cause",
    "plate", "crew_type", "profile", "kind",
]
# Header of each list's labels in lookup workbooks, in the same order; its IDs stand under "ID <header>".
LOOKUP_HEADERS = [
    "PREFIXO", "MUNICIPIO", "EFETIVIDADE", "TIPO SERVICO COMERCIAL", "SUBTIPO SERVICO COMERCIAL",
    "MOTIVO RECLAMACAO EMERGENCIA", "CAUSA", "PLACA", "TIPO EQUIPE", "PERFIL", "TIPO",
]
# The seven lists the feeds are joined to.
USED_LOOKUP_LISTS = LOOKUP_LISTS[:7]

ENRICHED_COLUMNS = [
    "crew", "order_no", "city", "order_type", "order_subtype", "outcome", *TIME_COLUMNS,
    "crew_id", "city_id", "outcome_id", "type_id", "subtype_id",
    "crew_orders_month", "crew_orders_day", "city_failed_month", "city_failed_day",
    "response_min",
]
UNIFIED_COLUMNS = [*ENRICHED_COLUMNS, "channel", "channel_id"]

# Export header of the unified table, column by column.
UNIFIED_EXPORT_NAMES = [
    "PREFIXO", "OS", "MUNICIPIO", "TIPO OS", "SUB OS", "EFETIVIDADE", "DATA SOLICITACAO",
    "DATA INICIO DESLOCAMENTO", "DATA FIM DESLOCAMENTO", "DATA INICIO EXECUCAO",
    "DATA FIM EXECUCAO", "ID PREFIXO", "ID MUNICIPIO", "ID EFETIVIDADE", "ID TIPO OS",
    "ID SUB OS", "QTD OS POR PREFIXO(MES)", "QTD OS POR PREFIXO(DIA)",
    "EFETIVIDADE POR CIDADE (MES)", "EFETIVIDADE POR CIDADE (DIA)", "TEMPO_RESPOSTA",
    "STATUS", "ID STATUS",
]

# Export header of the 15 columns the scored table adds to the unified ones.
SCORED_EXTRA_EXPORT_NAMES = [
    "DURACAO_SERVICO", "TEMPO_EXECUCAO", "TEMPO_DESLOCAMENTO", "DIA_SEMANA_FIM_DESLOCAMENTO",
    "MES_FIM_DESLOCAMENTO", "DIA_SEMANA_IN_DESLOCAMENTO", "MES_IN_DESLOCAMENTO",
    "DURACAO_SERVICO_PRED", "TEMPO_RESPOSTA_PRED", "MES_FUTURO", "TEMPO_IDEAL_PRED",
    "MES_SOLICITACAO", "TEMPO_DESLOCAMENTO_PRED", "PREVISAO_DURACAO_PREFIXO",
    "PREVISAO_DURACAO_CIDADE",
]
SCORED_EXPORT_NAMES = [*UNIFIED_EXPORT_NAMES, *SCORED_EXTRA_EXPORT_NAMES]

FEATURE_EXTRA_COLUMNS = [
    "service_min", "work_min", "travel_min", "travel_end_weekday", "travel_end_month",
    "travel_start_weekday", "travel_start_month", "request_weekday", "request_month",
    "future_quarter", "future_month", "in_horizon",
]
FEATURE_COLUMNS = [*UNIFIED_COLUMNS, *FEATURE_EXTRA_COLUMNS]

# The eight base model features.
BASE_FEATURES = [
    "city_id", "channel_id", "type_id", "subtype_id", "crew_orders_month", "crew_orders_day",
    "city_failed_month", "city_failed_day",
]

# Response-time caps in minutes per channel id.
RESPONSE_CAPS = {1001: 7200, 1002: 1440}
TRAVEL_CAP_MIN = 120

SCORED_COLUMNS = [
    *UNIFIED_COLUMNS, "service_min", "work_min", "travel_min", "travel_end_weekday",
    "travel_end_month", "travel_start_weekday", "travel_start_month", "service_min_pred",
    "response_min_pred", "future_month", "ideal_min_pred", "request_month", "travel_min_pred",
    "crew_median_pred", "city_median_pred",
]
