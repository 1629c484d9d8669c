"""Web archives: write pages as WARC files, read them back, and index their captures.

``records`` implements the record format, ``archives`` the source and sink, and ``index`` the
external merge sort that orders all captures by URL and time.
"""

from dimlake.llm.warc.archives import read_archives, write_archives
from dimlake.llm.warc.index import capture_histories

__all__ = ["capture_histories", "read_archives", "write_archives"]
