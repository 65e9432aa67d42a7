"""``python -m postfeed.llm JOB SOURCE`` runs one job on the corpus of a data folder."""

from postfeed.cli import main
from postfeed.jobs import jobs_in
from postfeed.llm import queries

if __name__ == "__main__":
    main(jobs=jobs_in(queries))
