import sys

from armslength.cli import main

sys.exit(main())
