"""TLS certificate monitoring and analytics for large fleets of endpoints, on Apache Spark.

Terminology used throughout the package:

attempt
    A single connection to an endpoint, which returns either a certificate or an error message.
check
    All attempts for one endpoint in one run, reduced to the attempt that determines its verdict.
sighting
    A successful check that recorded the certificate's serial number.
certificate
    Identified by its issuing organization and serial number.
"""

__version__ = "0.1.0"
