"""unitwise: Spark analyses of academic records.

Transcript enrichment, cohort selection, project and elective credit, enrollment
series, unit distributions, roster reconciliation, peer assessment, faculty
workload surveys and exam statistics, each as DataFrame functions that run on
Spark at any scale.
"""

__version__ = "0.1.0"
