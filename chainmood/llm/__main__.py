"""Command-line interface: `python -m chainmood.llm JOB DATA_DIR [--save FOLDER] [job options]`."""

from chainmood.cli import main
from chainmood.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
