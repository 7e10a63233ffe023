"""Response-time analytics for question-and-answer sites, on Apache Spark."""

from answerpace.plans.dump_report import fast_responders_from_xml
from answerpace.plans.report import fast_responders, publish_report
from answerpace.plans.report_sql import fast_responders_sql
from answerpace.session import build_session

__all__ = [
    "build_session",
    "fast_responders",
    "fast_responders_from_xml",
    "fast_responders_sql",
    "publish_report",
]
