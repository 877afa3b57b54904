"""tarmac: a PySpark warehouse for change-captured airline booking data.

Raw change-data-capture tables (bookings, passengers, flight legs, tickets and
their bridges) are typed leniently, deduplicated, historised (type-2), joined
into a ticket-segment fact with passenger and route dimensions, kept fresh
incrementally or by streaming, and checked by declarative data-quality rules.

Layout:

* ``tarmac.sources``   -- reading raw tables, schema checks, table and view sinks
* ``tarmac.functions`` -- Column expressions (lenient parsing, keys, derived fields)
* ``tarmac.operators`` -- general DataFrame operators (change handling, joins,
  merges, type-2 history, quality checks)
* ``tarmac.plans``     -- the booking warehouse built from those operators
* ``tarmac.streaming`` -- Structured Streaming jobs that keep tables current
"""

from tarmac.config import DEFAULT_RUN, RunContext

__all__ = ["DEFAULT_RUN", "RunContext"]
