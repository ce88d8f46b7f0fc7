"""Detect license texts and notices with word-level template matching."""

from spindrift.llm.licenses.automata import Template
from spindrift.llm.licenses.scan import scan_licenses
from spindrift.llm.licenses.templates import LICENSES, TELLTALE_PHRASES

__all__ = ["LICENSES", "TELLTALE_PHRASES", "Template", "scan_licenses"]
