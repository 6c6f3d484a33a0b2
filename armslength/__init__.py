"""Prepare, clean and analyse A/B experiments on loan outreach with Apache Spark."""

from armslength.analysis.staging import enrich, stage
from armslength.operators.arms import analyze
from armslength.sources.warehouse import Warehouse
from armslength.spec import ExperimentSpec

__all__ = ["ExperimentSpec", "Warehouse", "analyze", "enrich", "stage"]
