"""paystats: PySpark jobs that turn landed payment-statistics reports into clean tables and metrics.

The package is organised by role:

* ``functions`` - ``Column -> Column`` helpers: text, numbers, month formats, fiscal calendar,
  bank classification and rounded ratios.
* ``sources`` - readers for the landing zone (file manifest, decoded workbook cells, PDF pages and
  tables, CSV lines) and decoders for raw files.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: header detection and column mapping,
  first-row-wins de-duplication, growth and share windows, repeatable loads and CSV export.
* ``plans`` - the jobs themselves: the flat model, the star model, report and portal extraction,
  dashboard measures and audits.
* ``streaming`` - Structured Streaming versions of the ingestion jobs.
"""

from paystats.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
