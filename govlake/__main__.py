from govlake.cli import main

main()
