"""paddock: bulk track-day data jobs on Spark.

Racing classes, riders, a fleet of bikes and the sessions ridden on them are
held as four DataFrames in a :class:`paddock.db.Db`.  Reports, audits and bulk
write jobs are plain DataFrame functions; nothing is collected to the driver
beyond scalars and tiny guard checks.
"""

from paddock.db import Db
from paddock.errors import JobRefused

__all__ = ["Db", "JobRefused"]
