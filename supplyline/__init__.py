"""supplyline: supplier-catalog intake as Spark jobs.

Vendors post product forms in browser sessions, hand in feed files and keep
digital-asset bundles in an object store.  This package turns each of those
flows into DataFrame jobs that run over all vendors and sessions at once:

* product intake: validate forms, admit products into one-vendor batches,
  split them into eight catalog tables and derive prices by eight methods;
* file landing: check upload requests, route feed files to bronze or silver
  paths and record manifests and completion markers;
* asset sync: fingerprint bundles, reuse unchanged ones and retire
  superseded copies.

Sub-packages:
    functions  column expressions (stripping, numeric tests, formatting, vocabularies)
    sources    table schemas and readers, object-store listings and file sinks
    operators  the table-to-table jobs
    plans      end-to-end jobs that chain operators and apply their effects
    streaming  Structured Streaming forms of intake, landing and asset matching
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
