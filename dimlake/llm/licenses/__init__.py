"""Find license names and notices in documents, including approximate matches."""

from dimlake.llm.licenses.scan import scan_licenses
from dimlake.llm.licenses.templates import LICENSE_NAMES, TEMPLATES, Template

__all__ = ["LICENSE_NAMES", "TEMPLATES", "Template", "scan_licenses"]
