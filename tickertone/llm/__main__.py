"""Run a corpus job: `python -m tickertone.llm JOB DATA_DIR [--output-dir DIR]`."""

from tickertone.cli import main
from tickertone.llm import jobs

if __name__ == "__main__":
    main(offered={name: getattr(jobs, name) for name in jobs.__all__})
