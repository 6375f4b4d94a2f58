"""Bank ledger analytics on Apache Spark: builds daily marts and the Form 101 trial balance from CSV feeds."""

from saldora.model.periods import Period
from saldora.session import build_session
from saldora.sources.ledger import Ledger
from saldora.sources.warehouse import Warehouse

__all__ = ["Ledger", "Period", "Warehouse", "build_session"]
