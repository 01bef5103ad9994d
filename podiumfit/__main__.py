from podiumfit.cli import main

raise SystemExit(main())
