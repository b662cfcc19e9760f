"""vitalake: a patient-record and blood-pressure lakehouse on Apache Spark.

Landed FHIR Patient files and a stream of blood-pressure Observation messages
are refined into silver tables, summarised per patient in a gold table and
turned into an enriched outbound feed with alerts for critical readings.
"""

__version__ = "0.1.0"
