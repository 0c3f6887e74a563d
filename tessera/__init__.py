"""tessera: Spark jobs that prepare clinical-study and biobank lab data for analysis.

The package turns three raw sources into analysis tables:

* identity-service payloads (paged JSON subject listings) become a subject
  crosswalk, pseudonymised with an MD5 hash;
* clinical form exports (CSV pages) become one text table per form and the
  typed ``subject``, ``meal``, ``visit`` and ``visit_medications`` tables;
* lab inventory tables become staged subject, visit and specimen tables.

Every step is a DataFrame transformation; I/O happens only at the edges
(``tessera.sources`` and ``tessera.operators.publish``).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
