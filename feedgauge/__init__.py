"""Product analytics on Spark for an app with a news feed and a messenger."""

from feedgauge.functions.periods import Period
from feedgauge.session import build_session
from feedgauge.sources.inputs import Inputs, SuppliedInputs
from feedgauge.sources.warehouse import Warehouse

__all__ = ["Inputs", "Period", "SuppliedInputs", "Warehouse", "build_session"]
