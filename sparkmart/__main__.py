import sys

from sparkmart.cli import main

sys.exit(main())
