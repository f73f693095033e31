"""Train/test splitting by agent, so that models are evaluated on unseen agents."""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, pmod, when, xxhash64

from govlake.model.tables import AGENT_KEY

_NUM_FOLDS = 5


def split_by_agent(label_col: str) -> Column:
    """Return `unlabelled` if the label is null, otherwise `test` for about 20% of agents and `train` for the rest.

    The split depends only on the agent id, so it is deterministic and keeps all of an agent's rows together.
    """
    is_holdout = pmod(xxhash64(AGENT_KEY), lit(_NUM_FOLDS)) == 0
    return (
        when(isnull(label_col), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
