import sys

from viewloom.cli import main

sys.exit(main())
