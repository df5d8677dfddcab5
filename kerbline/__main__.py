import sys

from kerbline.cli import main

sys.exit(main())
