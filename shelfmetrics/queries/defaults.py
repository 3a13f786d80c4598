"""Default settings for the predefined queries. The underlying functions also accept other values."""

from datetime import UTC, date, datetime

from shelfmetrics.functions.times import subtract_years
from shelfmetrics.operators.changes import Selection
from shelfmetrics.operators.org_tree import Scope
from shelfmetrics.plans.marks import LOAN_HISTORY_YEARS, WATERMARK_OVERLAP

AS_OF = datetime(2025, 9, 1, tzinfo=UTC)
LAST_RUN = datetime(2025, 8, 1, 20, tzinfo=UTC)
PREFIX = "library"
SCOPE = Scope("arven, Bolta, CIRMO-02", include_descendants=True)

LOAN_HISTORY_START = subtract_years(AS_OF, LOAN_HISTORY_YEARS)
FULL_RUN = Selection.of(SCOPE, AS_OF, loans_since=LOAN_HISTORY_START)
DIFF_RUN = Selection.of(SCOPE, AS_OF, since=LAST_RUN - WATERMARK_OVERLAP)

# The incremental run one month later, over the tables with the change feed applied.
NEXT_DIFF_RUN = Selection.of(
    SCOPE, datetime(2025, 10, 1, tzinfo=UTC), since=AS_OF - WATERMARK_OVERLAP
)

# Train/test split points: models are trained on earlier data and evaluated on later data.
YEAR_SPLIT = datetime(2025, 1, 1, tzinfo=UTC)
HALF_YEAR_SPLIT = datetime(2025, 3, 1, tzinfo=UTC)
FORECAST_START = date(2025, 8, 4)
