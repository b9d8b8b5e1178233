"""orrery: observational-health and census analytics as Spark DataFrame jobs.

Two workflows are covered:

* patient-level prediction over OMOP Common Data Model tables: cohort
  definitions become cohorts, a year of history becomes a feature matrix,
  rows are labelled and preprocessed, and classifiers are compared by AUC;
* census geography: fixed-width census microdata described by DDI codebooks
  is counted per region and education level, joined to region shapes and
  scaled to 0-1 for mapping.

Every operator is a ``DataFrame -> DataFrame`` function; the ``plans``
package composes them into the two end-to-end workflows and ``jobs`` exposes
one callable per named job taking ``(spark, location)``.
"""

__version__ = "0.1.0"
