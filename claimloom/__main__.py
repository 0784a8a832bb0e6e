import sys

from claimloom.cli import main

sys.exit(main())
