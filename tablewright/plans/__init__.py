"""Running named outputs, scratch folders and physical-plan checks."""

from tablewright.plans.reports import run_reports
from tablewright.plans.settings import apply_settings, cluster_settings
from tablewright.plans.workspace import checkpoint_root, scratch_dir

__all__ = ["apply_settings", "checkpoint_root", "cluster_settings", "run_reports", "scratch_dir"]
