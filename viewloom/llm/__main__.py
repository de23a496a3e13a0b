"""``python -m viewloom.llm JOB DATA_DIR OUTPUT_DIR``"""

from viewloom.cli import main
from viewloom.llm.jobs import JOBS
from viewloom.llm.runtime import SESSION_SETTINGS

if __name__ == "__main__":
    raise SystemExit(main(jobs=JOBS, settings=SESSION_SETTINGS))
