"""Business constants of the stock integration between the source and target ERP.

Every value here is a fixed code or label that both ERPs agree on; results are only right
when these match the values the systems use, so they are stated plainly and kept together.
"""

from __future__ import annotations

# Branch pairs: (source ERP branch code, target ERP branch code, report label).
BRANCH_PAIRS = (
    ("210", "0102", "0102 - CONTAGEM"),
    ("220", "0103", "0103 - PARA DE MINAS"),
    ("280", "0104", "0104 - PORANGATU"),
    ("510", "0105", "0105 - PARAISO"),
)

# Movement-type profiles whose documents are production movements (item reconciliation scope).
PRODUCTION_PROFILES = ("ABT0104", "ABT0105", "ABT0106", "PCP0301", "PCP0302")

# Source movement type of slaughter documents.
SLAUGHTER_MOVE_TYPE = "T817"

# Direction labels of source documents: inbound tables and outbound tables.
INBOUND = "ENTRADA"
OUTBOUND = "SAIDA"
ALL = "TODOS"  # wildcard value of optional filters

# Item reconciliation statuses (code, message), in rule order.
ITEM_STATUS = {
    "1": "Product not mapped",
    "2": "Wrong product posted",
    "3": "Quantity mismatch",
    "4": "Not integrated",
    "5": "Second quantity mismatch",
    "6": "Date mismatch",
    "7": "Duplicate event",
    "8": "Ok",
}
STATUS_NOT_INTEGRATED = "4"
STATUS_OK = "8"

# Ledger posting types excluded from item reconciliation.
EXCLUDED_ITEM_POSTING_TYPES = ("999", "498")

# Ledger posting type labels shown on item totals.
POSTING_TYPE_LABELS = {"010": "Apontamento", "501": "Requisição"}

# Slaughter legs: sub-item 0 is the animal lot consumed (requisition), others the output.
LEG_CONSUMPTION = "RE0"
LEG_OUTPUT = "PR0"
LEG_LABELS = {"RE0": "REQUISIÇÃO", "PR0": "APONTAMENTO"}
# Unit shown when the ledger gives none.
DEFAULT_UNITS = {"PR0": "KG", "RE0": "CB"}

# Slaughter cattle: animal sex on the lot line maps to these legacy products and descriptions.
CATTLE_BY_SEX = {
    "M": ("80", "BOVINO MACHO - ABATE"),
    "F": ("90", "BOVINO FEMEA - ABATE"),
}

# Slaughter verdicts; the first three mark a divergent leg.
VERDICT_PENDING = "PENDENTE INTEGRACAO"
VERDICT_QTY = "QUANT. COM DIVERGECIA"
VERDICT_UNPAIRED = "OP M.P <> OP P.A"
VERDICT_OK = "OK"
DIVERGENT_VERDICTS = (VERDICT_PENDING, VERDICT_QTY, VERDICT_UNPAIRED)

# Integration events per movement-type profile: (profile, event type, event text).
EVENT_BY_PROFILE = (
    ("ABT0103", "1", "Romaneio de Gado"),
    ("ABT0112", "1", "Bovino/Suíno - Abate - Romaneio de abate valorizado peso vivo"),
    ("ABT0113", "1", "Bovino/Suíno - Abate - Romaneio de abate valorizado peso morto"),
    ("CPA0101", "2", "Pedido de Compra"),
    ("VDA0203", "10", "Autorização Devolução Venda"),
    ("VDA0501", "9", "Romaneio de Venda"),
)

# Event operations: integrate again, or reverse.
OPERATION_INTEGRATE = "15"
OPERATION_REVERSE = "16"

# Audit line prefixes of a real resend and of a dry run.
AUDIT_PREFIX_SENT = "REENVIANDO REGISTRO: "
AUDIT_PREFIX_DRY_RUN = "TESTANDO REGISTRO: "

# Maintenance request actions and commands.
ACTION_INTEGRATE = "INTEGRAR"
ACTION_REVERSE = "ESTORNAR"
COMMAND_PREVIEW = "PREVIEW"
COMMAND_EXECUTE = "EXECUTE"

# Ledger note that blocks integration, and the posting type that is exempt from it.
BLOCKING_MARKER = "ORIGEM.PLEA001"
BLOCKING_EXEMPT_TYPE = "998"

# Target product of maintenance work orders, never touched by the order checks.
MAINTENANCE_PRODUCT = "MANUTENCAO"

# Ledger flag values.
FLAG_YES = "S"
FLAG_DELETED = "*"

# Queue statuses.
QUEUE_WAITING = "1"
QUEUE_DONE = "2"
QUEUE_ERROR = "3"
QUEUE_CANCELLED = "X"

# Encoding of the queue's binary payload and response columns.
QUEUE_TEXT_ENCODING = "ISO-8859-1"

# Date that the target ERP's blank or malformed yyyyMMdd text reads as.
BLANK_DATE = "1900-01-01"

# Row cap of the ordered slaughter report when a cap is asked for.
SLAUGHTER_REPORT_CAP = 1_000_000


def resolve_branch(code: str | int | None) -> tuple[str, str, str] | None:
    """Return the (source, target, label) pair for either code of a pair, else None."""
    if code is None:
        return None
    text = str(code).strip()
    for pair in BRANCH_PAIRS:
        if text in (pair[0], pair[1]):
            return pair
    return None
