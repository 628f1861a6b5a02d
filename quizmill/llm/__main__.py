"""Run a corpus job: ``python -m quizmill.llm JOB DATA_DIR``."""

from quizmill import llm
from quizmill.cli import main

if __name__ == "__main__":
    main(packages=[llm])
