"""Tillhouse turns raw CRM and ERP feeds into a sales warehouse on Apache Spark."""

from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import build_session

__all__ = ["Warehouse", "build_session"]
