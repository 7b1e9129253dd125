"""contactmesh: consolidate the contact details of insurance parties with Spark.

Policy holders, insured people and beneficiaries are read from base and
change-log tables, gated by contract state or policy-change status, matched
to addresses, cleaned and written to one contact table. Around that load sit
checks (keys, widths), key-range reports, table lifecycle and lookup layout,
change-log history, person-level analytics and streaming variants.
"""

__version__ = "0.1.0"
